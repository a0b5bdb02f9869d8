"""Importance resampling: draw documents that look like a target collection.

A document's features are its runs of one to three words, hashed to a fixed
number of buckets.  A bucket's gain says how much more often the target uses
it than the corpus does, and a document's weight is the sum of its gains.  With
Gumbel noise on top, the highest scores are a sample without replacement, drawn
in proportion to the weights.

Words are numbered within each slice of texts.  A longer run is a pair: a run
one word shorter, and the next word.  So only distinct pairs are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, staged
from carestar.llm.words import text_pieces, words_of

BUCKETS = 10_000
LONGEST = 3  # words in a feature


def _inside(bounds: np.ndarray, words: int, run: int) -> np.ndarray:
    """Which of the runs of ``run`` words among ``words`` words do not cross the end of a text."""
    inside = np.ones(max(0, words - run + 1), bool)
    crossing = (bounds[1:, None] - np.arange(1, run)).ravel()
    inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    return inside


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each text's range among all words, and for each run length the runs' buckets and which of them are inside a text."""
    words, bounds = words_of(texts)
    coded = words.dictionary_encode()
    own = coded.indices.to_numpy().astype(np.int64)
    plain = [word.encode() for word in coded.dictionary.to_pylist()]
    following = [b" " + word for word in plain]
    checks, runs, found = np.fromiter(map(crc32, plain), np.int64, len(plain)), own, []
    for run in range(1, LONGEST + 1):
        if run > 1:
            pairs = pa.array(runs[:-1] * len(plain) + own[run - 1 :]).dictionary_encode()
            before, last = np.divmod(pairs.dictionary.to_numpy(), max(1, len(plain)))
            longer = map(crc32, map(following.__getitem__, last.tolist()), checks[before].tolist())
            checks, runs = np.fromiter(longer, np.int64, len(last)), pairs.indices.to_numpy().astype(np.int64)
        found.append(((checks % buckets)[runs], _inside(bounds, len(own), run)))
    return bounds, found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features all rows of ``texts`` (column ``text``) have in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, piece in text_pieces(batch.column("text")):
                for at, inside in features(piece, buckets)[1]:
                    counts += np.bincount(at[inside], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket, a thousand times the logarithm of its share in ``target`` against ``corpus``, each count plus one."""
    every, wanted, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [floor(1000 * log((t + 1) * (every + n) / ((s + 1) * (wanted + n)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64
    )


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """The columns of ``docs`` without ``text``, and ``n_words``, ``n_features`` and ``weight``; columns with these names are replaced."""
    kept = docs.drop("n_words", "n_features", "weight")
    others = [c for c in kept.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    new = ("n_words", "n_features", "weight")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            sums = np.zeros((len(new), len(batch)), np.int64)
            for row, piece in text_pieces(batch.column("text")):
                bounds, found = features(piece, len(gain))
                rows = slice(row, row + len(piece))
                sums[0, rows] = np.diff(bounds)
                for at, inside in found:
                    last = np.minimum(bounds, len(at))
                    sums[1, rows] += np.diff(np.concatenate([[0], np.cumsum(inside)])[last])
                    sums[2, rows] += np.diff(np.concatenate([[0], np.cumsum(gain[at] * inside)])[last])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *map(pa.array, sums)], names=[*others, *new])

    schema = kept.select(*others, *[F.lit(0).cast("long").alias(name) for name in new]).schema
    return kept.mapInArrow(run, schema)


def _noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel value that depends on the id and ``seed`` alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(weighed: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Add ``score`` and ``rank`` to the rows of :func:`weigh`; ``rank`` counts the drawn rows from 1 and is null for others.

    Drawn are the highest scores among rows of ``min_words`` words or more,
    ``percent`` of them, rounded down.  Ties go to the smaller ``doc_id``, null
    ids last.  Rows are numbered over all partitions by the size of those before,
    so no task sees them all.
    """
    fits = F.col("n_words") >= min_words
    rows = weighed.drop("score", "rank").withColumns({"score": F.col("weight") + _noise(F.col("doc_id"), seed), "_row": F.monotonically_increasing_id()})
    order = [F.desc("_fits"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("_row")]
    rows = staged(rows.withColumn("_fits", fits), "resampling-scores")
    ranged = staged(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "resampling-order"
    )
    part = F.shiftright("_at", 33)
    parts = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.count_if("_fits").alias("_fit"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    quota = parts.agg(F.floor(F.sum("_fit") * percent / 100).alias("_quota"))
    numbered = ranged.withColumn("_part", part).join(F.broadcast(starts), "_part").join(F.broadcast(quota))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return numbered.withColumn("rank", F.when(place <= F.col("_quota"), place)).drop("_part", "_start", "_quota", "_at", "_row", "_fits")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text``) drawn to resemble ``target`` (``text``), whole and in their own columns.

    Rows that share an id with a drawn one come along.  Rows without an id are
    never drawn: nothing tells them apart.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    drawn = draw(weigh(docs.select("doc_id", "text"), gains), percent, min_words, seed).where("rank is not null")
    return docs.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each document resembles the benchmark's texts, and which twentieth of them is drawn."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_table(spark, sf_dir, "benchmark")))
    return draw(weigh(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")
