"""Relational helpers shared by several plans.

* :func:`bounded_broadcast` broadcasts a side only when the optimizer's size
  estimate proves it small; larger sides are left to AQE's runtime choice.
* :func:`latest_per_key` and :func:`top_n_per_group` rank inside a window
  that Spark turns into a ``WindowGroupLimit`` (a partial top-n before the
  shuffle), so a hot key or a large group of copies never reaches one task whole.
* :func:`first_rows` is a top-n over a whole table, merged in two levels.
* :func:`role` projects one dimension under a role-specific set of names.
* :func:`conform` casts and orders columns to a declared schema, padding
  missing ones with typed NULLs, so that branches can be unioned by name.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size (bytes) that is broadcast without asking AQE.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a plan, or None if it cannot be read."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(stats.sizeInBytes().toString())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast only when the estimated size is known and below ``limit_bytes``.

    Otherwise the DataFrame is returned unchanged and the join strategy is left
    to Spark (shuffle join, or AQE's runtime broadcast when the shuffled side
    turns out small).
    """
    size = estimated_size_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Column) -> DataFrame:
    """One row per key: the first row by ``order`` (e.g. ``F.desc('extracted_at')``)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int | None,
    rank_col: str,
) -> DataFrame:
    """Number rows within each group by ``order`` from 1 and keep the first ``n`` (all if None)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked


def first_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``.

    Each partition keeps its own first ``n``; these are merged by about the square
    root of the number of partitions before one task merges the rest.  So no
    task gets ``n`` rows from every partition, as it would from ``orderBy`` and ``limit`` alone.
    """

    def of_partition(rows: DataFrame) -> DataFrame:
        # The lower 33 bits of this id count the rows of a partition.
        numbered = rows.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
        return numbered.where(F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) < n).drop("_place")

    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = of_partition(of_partition(df).repartition(math.isqrt(partitions) + 1))
    return merged.orderBy(*order).limit(n)


def role(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Project ``df`` as ``{new_name: old_name}`` for one role of a role-playing dimension."""
    return df.select(*[F.col(old).alias(new) for new, old in names.items()])


def conform(
    df: DataFrame,
    schema: T.StructType,
    values: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types.

    ``values`` supplies expressions by column name; other columns are taken
    from ``df`` when present and are typed NULLs otherwise.  Columns named in
    ``keep`` are carried in front, unchanged.
    """
    values = dict(values or {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in values:
            expr = values[field.name]
        elif field.name in present:
            expr = F.col(field.name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*[F.col(k) for k in keep], *cols)


def any_null(*cols: str) -> Column:
    """True when any of the columns is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out
