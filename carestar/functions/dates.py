"""Date keys and calendar arithmetic.

Date keys are ``yyyyMMdd`` numbers resolved through ``date_dim``; sentinel
keys (-1, -2) have a NULL date and never resolve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.relational import bounded_broadcast


def known_dates(date_dim: DataFrame) -> DataFrame:
    """date_dim rows with a real date: ``date_key, date_value, year_month``."""
    return date_dim.where(F.col("date_value").isNotNull()).select("date_key", "date_value", "year_month")


def with_calendar(
    df: DataFrame,
    date_dim: DataFrame,
    key_col: str,
    prefix: str,
    how: str = "inner",
) -> DataFrame:
    """Attach ``{prefix}Date`` and ``{prefix}YearMonth`` for a date-key column.

    ``how='inner'`` drops rows whose key has no dated row; ``'left'`` keeps them
    with NULLs.  date_dim is a calendar (a fixed number of days), so it is
    broadcast behind a size check.
    """
    dates = known_dates(date_dim).select(
        F.col("date_key").alias(f"_{prefix}_key"),
        F.col("date_value").alias(f"{prefix}Date"),
        F.col("year_month").alias(f"{prefix}YearMonth"),
    )
    joined = df.join(bounded_broadcast(dates), F.col(key_col) == F.col(f"_{prefix}_key"), how)
    return joined.drop(f"_{prefix}_key")


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(date, "Mon"), 7)
