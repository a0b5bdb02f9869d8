"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed place on a hash scale.  Per source, word counts are
summed by the leading bits of that place; the running sums show in which bucket
the source's budget ends, and only that bucket is summed again by the next
bits.  What remains is one threshold per source, and a document is in the mix if
its place is below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, staged, word_count

_BITS = 10  # of the hash for each of the histograms
_LEVELS = 3


def _place() -> Column:
    """A document's fixed place among 2**30: equal for equal rows, spread out for copies under other ids."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _BITS * _LEVELS)


def _targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its words and its target.

    A source's share follows its weight but stops at ``max_repeats`` times its
    words.  With sources ordered by how soon they stop, the words per unit of
    weight that the others get is the largest of the levels found by stopping
    the first 0, 1, 2, ... of them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("_weight", F.get(cycle, (F.col("_rank") - 1) % len(weights))).withColumn(
        "_most", F.col("source_size") * float(max_repeats)
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy(F.lit(0))
    sooner = Window.partitionBy(F.lit(0)).orderBy(F.col("_most") / F.col("_weight"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(sooner), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(sooner), F.lit(0.0))
    return (
        weighted.withColumn("_level", left / open_weight)
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least("_most", F.col("_level") * F.col("_weight")).alias("target"))
    )


def mixing_thresholds(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How much of each source the mix takes: one row per value of ``source``, null included.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Sources in code point
    order, null last, take ``weights`` in turn.  All documents of a source are
    taken ``repeats`` times, and those placed below ``threshold`` once more.
    """
    sizes = staged(docs.select("source", word_count(F.col("text")).alias("size"), _place().alias("place")), "mix-sizes")
    cut = _targets(sizes, weights, max_repeats).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int").alias("repeats"),
    )
    cut = staged(
        cut.withColumn("_budget", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("_bucket", F.lit(0).cast("long")),
        "mix-targets",
    )
    for level in range(1, _LEVELS + 1):
        shift = _BITS * (_LEVELS - level)
        found = (
            sizes.join(cut.select(F.col("source").alias("_s"), F.col("_bucket").alias("_b")), F.col("source").eqNullSafe(F.col("_s")))
            .where(F.shiftright("place", shift + _BITS) == F.col("_b"))
            .groupBy("source", F.shiftright("place", shift).alias("_next"))
            .agg(F.sum("size").alias("_words"))
            .withColumnRenamed("source", "_s")
        )
        so_far = Window.partitionBy("_s").orderBy("_next").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = cut.drop("_words").join(
            found.withColumn("_sum", F.sum("_words").over(so_far)), F.col("source").eqNullSafe(F.col("_s")), "left"
        )
        # A source without words has no bucket beyond its budget, but keeps its row.
        end = F.when(F.col("_sum") > F.col("_budget"), F.struct("_next", "_words", "_sum"))
        cut = staged(
            running.groupBy("source", "source_size", "target", "repeats", "_budget")
            .agg(F.min(end).alias("_end"))
            .select(
                "source",
                "source_size",
                "target",
                "repeats",
                (F.col("_budget") - F.coalesce(F.col("_end._sum") - F.col("_end._words"), F.lit(0))).alias("_budget"),
                F.coalesce("_end._next", F.lit(0)).alias("_bucket"),
                F.coalesce("_end._words", F.lit(0)).alias("_words"),
            ),
            "mix-thresholds",
        )
    nearer_with = F.col("_words") - F.col("_budget") < F.col("_budget")
    return cut.select(
        "source", "source_size", "target", "repeats", (F.col("_bucket") + nearer_with.cast("long")).alias("threshold")
    )


def mix(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0 to the most repeats) to every row of ``docs``."""
    kept = docs.drop("source_size", "target", "copies")
    plan = thresholds.withColumnRenamed("source", "_source")
    return (
        kept.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", F.col("repeats") + (_place() < F.col("threshold")).cast("int"))
        .select(*kept.columns, "source_size", "target", "copies")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2 and 3 in turn.

    An empty table gives an empty result; documents without words are taken
    with 0 words; rows equal in all columns are taken alike.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return (
        mix(docs, mixing_thresholds(docs))
        .withColumn("size", word_count(F.col("text")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
    )
