"""Report scope: which date windows and service areas one run covers.

A run over one window and one area is the common case.  The same plans also
serve every area at once, or every month of a span at once: each fact row is
tagged with the windows (``_win``) and areas (``_area``) it belongs to, and
every join and grouping downstream carries those tags as extra keys.  So a
multi-area or multi-month report is one pass over the facts, not one pass
per area or month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_TAG = "_win"
AREA_TAG = "_area"
TAGS = (WINDOW_TAG, AREA_TAG)


@dataclass(frozen=True)
class DateWindow:
    """A labelled window of date keys, inclusive at both ends; a NULL bound matches nothing."""

    label: str
    lo: int | None
    hi: int | None


@dataclass(frozen=True)
class Scope:
    """Windows and service areas of a report run.

    ``areas=None`` means every non-NULL service area found in department_dim.
    """

    windows: tuple[DateWindow, ...]
    areas: tuple[str, ...] | None

    def area_array(self, departments: DataFrame) -> Column:
        """The covered areas as an array column (a scalar subquery when all areas are meant)."""
        if self.areas is not None:
            return F.array(*[F.lit(a) for a in self.areas])
        area = F.col("service_area_epic_id")
        return departments.where(area.isNotNull()).select(F.array_sort(F.collect_set(area))).scalar()

    def bounds(self) -> tuple[int | None, int | None]:
        """The first and last date key of all windows; NULL for both if none has dates."""
        usable = [w for w in self.windows if w.lo is not None and w.hi is not None]
        return (min(w.lo for w in usable), max(w.hi for w in usable)) if usable else (None, None)

    def restrict(self, df: DataFrame, key_col: str) -> DataFrame:
        """Keep rows whose date key lies in some window, tagged with each such window.

        The outer range is a static literal filter, so it reaches the Parquet scan.
        A key on the shared edge of two windows yields one row per window.
        """
        key = F.col(key_col)
        if len(self.windows) == 1:
            w = self.windows[0]
            return df.where(key.between(F.lit(w.lo), F.lit(w.hi))).withColumn(WINDOW_TAG, F.lit(w.label))
        usable = [w for w in self.windows if w.lo is not None and w.hi is not None]
        if not usable:
            return df.where(F.lit(False)).withColumn(WINDOW_TAG, F.lit(None).cast("string"))
        lo = min(w.lo for w in usable)
        hi = max(w.hi for w in usable)
        labels = F.array(*[F.when(key.between(w.lo, w.hi), F.lit(w.label)) for w in usable])
        return df.where(key.between(lo, hi)).withColumn(
            WINDOW_TAG, F.explode(F.filter(labels, lambda x: x.isNotNull()))
        )


def single_scope(lo: int | None, hi: int | None, area: str) -> Scope:
    return Scope(windows=(DateWindow("window", lo, hi),), areas=(area,))
