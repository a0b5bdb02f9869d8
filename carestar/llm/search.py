"""Ranked lexical search with the Best Position Algorithm.

Documents are read in segments.  In a segment every query term has an impact
list: its documents, highest impact first.  A query reads its lists from the top,
side by side, and looks up every new document in all of them at once.  These direct accesses also
mark places further down as seen.  A list's best position is the last one before
its first unseen place.  No unseen document can score more than the impacts at the best
positions together, so the search stops once that sum is strictly below the last
score that counts; equal scores are never missed.

The best documents so far go along from segment to segment of a task, so later
segments are mostly left after a few places.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, staged
from carestar.llm.words import text_pieces, words_of
from carestar.operators.relational import top_n_per_group

_NO_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last
_FIRST = 32  # places of each list that are read first; each further step reads twice as many


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id``, the number of words ``n``, and the numbers and counts of the terms in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row, piece in text_pieces(batch.column("text")):
                words, bounds = words_of(piece)
                terms = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy().astype(np.int64)
                texts = np.repeat(np.arange(len(piece)), np.diff(bounds))
                pairs, counts = np.unique((texts * len(known) + terms)[terms >= 0], return_counts=True)
                texts, terms = np.divmod(pairs, max(1, len(known)))
                offsets = pa.array(np.searchsorted(texts, np.arange(len(piece) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(piece)),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts)),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return staged(rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<bigint>"), "term-counts")


class Segment:
    """Impact lists of some documents, and each document's places in them."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        """``sizes`` says how many of the postings ``terms, impacts`` each document has."""
        self.ids = ids
        self.after = np.cumsum(sizes)
        self.first = self.after - sizes
        self.terms, self.impacts = terms, impacts
        self.order = np.lexsort((-impacts, terms))  # by place in the lists: posting
        self.place = np.empty_like(self.order)
        self.place[self.order] = np.arange(len(terms))
        self.docs = np.repeat(np.arange(len(ids)), sizes)[self.order]
        self.lists = np.searchsorted(terms[self.order], np.arange(n_terms + 1))

    def _look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All postings of ``docs``, and where each document's begin among them."""
        sizes = self.after[docs] - self.first[docs]
        starts = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.first[docs] - starts, sizes), starts

    def search(self, weights: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best of ``best`` and this segment's documents, as rows of score and id.

        ``weights`` has each term's weight in the query, 0 for other terms.
        """
        own = np.flatnonzero(weights)
        own = own[self.lists[own] < self.lists[own + 1]]
        at, ends = self.lists[own].copy(), self.lists[own + 1]
        positions = at.copy()  # the first unseen place of each list
        seen, met = np.zeros(len(self.order), bool), np.zeros(len(self.ids), bool)
        step = _FIRST
        while True:
            unseen = positions < ends
            bound = (weights[own[unseen]] * self.impacts[self.order[positions[unseen]]]).sum()
            if not unseen.any() or (len(best) == k and bound < best[-1, 0]):
                return best
            read = np.concatenate([self.docs[low : min(low + step, end)] for low, end in zip(at.tolist(), ends.tolist())])
            at, step = np.minimum(at + step, ends), 2 * step
            new = np.unique(read)
            new = new[~met[new]]
            if len(new):
                met[new] = True
                postings, starts = self._look_up(new)
                seen[self.place[postings]] = True
                scores = np.add.reduceat(weights[self.terms[postings]] * self.impacts[postings], starts)
                best = _best(np.concatenate([best, np.stack([scores, self.ids[new]], axis=1)[scores > 0]]), k)
            for n, (low, end) in enumerate(zip(positions.tolist(), ends.tolist())):
                while low < end and seen[low]:  # a stretch at a time
                    ahead = seen[low : low + 4 * _FIRST if low + 4 * _FIRST < end else end]
                    low += len(ahead) if ahead.all() else int(ahead.argmin())
                positions[n] = low


def _best(found: np.ndarray, k: int) -> np.ndarray:
    if len(found) > k:
        found = found[found[:, 0] >= np.partition(found[:, 0], -k)[-k]]
    return found[np.lexsort((found[:, 1], -found[:, 0]))][:k]


def _segments(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    """Rows of :func:`_term_counts` in runs that end with the batch in which they reach ``postings``."""
    rows, size = [], 0
    for batch in batches:
        rows.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= postings:
            yield pa.Table.from_batches(rows).combine_chunks()
            rows, size = [], 0
    if rows:
        yield pa.Table.from_batches(rows).combine_chunks()


def _search_all(queries: list[np.ndarray], term_weights: np.ndarray, n_docs: int, n_words: int, k: int, postings: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 2), np.int64) for _ in queries]
        for rows in _segments(batches, postings):
            terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
            sizes = pc.fill_null(pc.list_value_length(terms), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            found, own = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            length = 100 - 25 + 25 * rows.column("n").to_numpy() * n_docs // max(1, n_words)
            impacts = 1_000_000_000 * own // (1000 * own + 12 * np.repeat(length, sizes))
            full = sizes > 0
            ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()[full]
            segment = Segment(ids, sizes[full], found, impacts, len(term_weights))
            for number, query in enumerate(queries):
                weights = np.bincount(query, minlength=len(term_weights)) * term_weights
                best[number] = segment.search(weights, best[number], k)
        items = np.repeat(np.arange(len(queries)), [len(b) for b in best])
        scores, ids = np.concatenate(best or [np.empty((0, 2), np.int64)]).T
        yield pa.RecordBatch.from_arrays(
            [pa.array(items), pa.array(ids, mask=ids == _NO_ID), pa.array(np.ascontiguousarray(scores))], names=["_query", "doc_id", "score"]
        )

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_words: int = 100_000, postings: int = 1 << 20) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Words are runs of letters and digits, A-Z read as a-z.  Rare terms weigh more,
    and repeats in a document count less and less, the sooner the longer it is.  Only scores above 0 are listed, equal ones by ascending ``doc_id``, null
    ids last.  Rows with one id are ranked one by one.  Repeated rows of
    ``items`` are one item; a null or empty text finds nothing.

    Items are handled in blocks of about ``block_words`` words, one pass over the
    documents for each, and documents in segments of about ``postings`` entries, so memory
    stays bounded.
    """
    spark = docs.sparkSession
    wanted = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    words = wanted.agg(F.sum(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]++")))).first()[0] or 0
    blocks = max(1, -(-words // block_words))
    results = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        terms, bounds = words_of(pa.array([r["text"] for r in rows], pa.string()))
        vocabulary = pc.unique(terms)
        counts = _term_counts(docs, vocabulary)
        totals = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.full(len(vocabulary), floor(1000 * log(2 * totals[0] + 2)), np.int64)
        for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[row["term"]] = floor(1000 * log((2 * totals[0] + 2) / (2 * row["count"] + 1)))
        numbers = pc.index_in(terms, value_set=vocabulary).to_numpy()
        queries = [numbers[low:high] for low, high in zip(bounds[:-1], bounds[1:])]
        found = counts.mapInArrow(_search_all(queries, weights, *totals, k, postings), "_query long, doc_id long, score long")
        names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], wanted.select(F.lit(0).cast("long").alias("_query"), "item_id").schema)
        ranked = _merged(found, k).join(F.broadcast(names), "_query").select("item_id", "rank", "doc_id", "score")
        results = ranked if results is None else results.unionByName(ranked)
    return results


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all tasks, first among some of the tasks and then among all, so no step reads a row of every task."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = found.withColumn("_some", F.spark_partition_id() % 64)
    near = top_n_per_group(some, ["_query", "_some"], order, k, "rank").drop("rank", "_some")
    return top_n_per_group(near, ["_query"], order, k, "rank")


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
