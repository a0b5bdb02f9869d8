"""Connected components of a large graph with DataFrame joins (large-star / small-star).

The alternating large-star and small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), converge in a
logarithmic number of rounds.  Each round is a grouped minimum and a join
on the node key, so a node of very high degree is combined map-side and
split by AQE rather than gathered in one task.  Every round is written once to
the shared work folder and read back, so a lost executor never recomputes
earlier rounds; what tells that nothing changed is counted during that write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carestar.sources.sinks import new_run_folder


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_m"))
    return both.join(least, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    norm = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    least = norm.groupBy("src").agg(F.min("dst").alias("_m"))
    spokes = norm.join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    centers = least.select("src", F.col("_m").alias("dst"))
    return spokes.unionByName(centers).where(F.col("src") != F.col("dst")).distinct()


def _written(edges: DataFrame) -> tuple[DataFrame, dict]:
    """``edges`` from a written table, and their number and two combined hashes, equal for equal sets of edges."""
    seen = Observation()
    path = new_run_folder(edges.sparkSession, "component-edges")
    edges.observe(
        seen,
        F.count(F.lit(1)).alias("edges"),
        F.bit_xor(F.xxhash64("src", "dst")).alias("one_way"),
        F.bit_xor(F.xxhash64("dst", "src")).alias("other_way"),
    ).write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path), seen.get


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a ``node`` column (bigint); ``edges`` has ``src`` and ``dst``.
    Returns ``node, component``.  Raises if ``max_rounds`` rounds do not converge.
    """
    downward = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current, mark = _written(downward.where(F.col("src") != F.col("dst")).distinct())
    for _ in range(max_rounds):
        before = mark
        current, mark = _written(_small_star(_large_star(current)))
        if mark == before:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_label"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.least(F.coalesce("_label", "node"), F.col("node")).alias("component")
    )


def near_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest id at most two edges away.

    Nodes with one label are always connected; connected nodes share a label
    where one node links them all.  That takes three shuffles, against several
    rounds for :func:`connected_components`.  Returns ``node, component``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_m")).withColumnRenamed("src", "dst")
    return both.join(least, "dst").groupBy(F.col("src").alias("node")).agg(F.min("_m").alias("component"))
