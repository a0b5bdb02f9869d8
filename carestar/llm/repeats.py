"""Cut strings that occur earlier in the corpus, one bucket of suffixes at a time.

A suffix array over the whole corpus would put equal strings side by side, but
its suffixes don't fit in memory or on disk.  Two steps take its place.

A sparse cover of positions, chosen by content so that equal text has equal cover
positions, is ranked first: positions with the same next ``GRAM`` bytes meet in
one bucket and learn the earliest of them.  Runs of cover positions that point
into the same earlier text settle long repeats as a whole.  Only the suffixes at
the edges of such runs, and near the first copies, are left; they are sorted
bucket by bucket on all ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, staged
from carestar.llm.hashing import EXACT, SECOND, Running, text_slices

_NO_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last
_STEP = 1 << 15  # positions handled at a time, so that their hashes stay in the processor's cache
_REQUEST = "bucket int, slice long, keys binary, places binary"
_SLICES = "ids binary, lengths binary, body binary"


def _pack(values: np.ndarray) -> bytes:
    """Slowly growing numbers as compressed steps."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), kind), dtype=kind)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, edge: int) -> np.ndarray:
    """``best`` of each ``width`` values in a row, by the start of the window; ``edge`` fills up the last ones."""
    found, span = np.append(values, np.full(width - 1, edge, values.dtype)), 1
    while 2 * span <= width:
        found, span = best(found[:-span], found[span:]), 2 * span
    return best(found[: len(values)], found[width - span :])


class _Slice:
    """Some whole texts in the order of their ids, and which of their bytes start a repeated string."""

    def __init__(self, number: int, ids: bytes, lengths: bytes, body: bytes, length: int):
        self.number, self.length, self.gram = number, length, length // 2
        self.ids = np.frombuffer(ids, np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(np.frombuffer(lengths, np.int64))])
        self.data = np.frombuffer(zstandard.decompress(body), np.uint8)
        self.running = Running(self.data, EXACT)
        self.ends = np.repeat(self.offsets[1:], np.diff(self.offsets))

    def cover(self) -> np.ndarray:
        """Cover positions: those with the least hash in some window; every ``length`` bytes of a text hold one."""
        n, width = len(self.data) - self.gram + 1, self.gram - 1
        found = [np.empty(0, np.int64)]
        for low in range(0, n, _STEP):
            high = min(low + _STEP, n)
            first, last = max(0, low - width + 1), min(high + width - 1, n)
            hashes = self.running.hashes(slice(first, last), slice(first + self.gram, last + self.gram))
            least = _sliding(hashes, width, np.minimum, 0)
            least[np.arange(first, last) + width - 1 + self.gram > self.ends[first:last]] = 0
            chosen = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), least]), width, np.maximum, 0)[: len(least)]
            own = slice(low - first, high - first)
            found.append(low + np.flatnonzero((hashes[own] == chosen[own]) & (chosen[own] > 0)))
        return np.concatenate(found)

    def requests(self, places: np.ndarray, size: int, buckets: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """The strings at ``places``, each once, dealt to buckets by a second hash.

        Two strings are taken as equal if both their keys and their buckets agree.  As buckets
        become more with the input, chance matches do not become likelier in a larger corpus.
        """
        keys, first = np.unique(self.running.hashes(places, places + size), return_index=True)
        order = np.argsort(first)
        keys, places = keys[order], places[first[order]]
        ids = self.ids[np.searchsorted(self.offsets, places, "right") - 1]
        dealt = Running(self.data, SECOND).hashes(places, places + size) % np.uint64(buckets)
        for bucket in np.unique(dealt).tolist():
            own = dealt == bucket
            both = np.concatenate([_frame(_pack(places[own].astype(np.uint32))), _frame(_pack(ids[own]))])
            yield bucket, self.number, keys[own].tobytes(), both.tobytes()

    def settled(self, answers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """By byte: whether a repeat is known to start there, and whether one still may."""
        places = self.cover()
        known, open_ = np.zeros(len(self.data) + 1, np.int32), np.zeros(len(self.data) + 1, np.int32)
        if not len(places):
            return known[:-1] > 0, open_[:-1] > 0
        answer = np.concatenate([np.frombuffer(a, _ANSWER) for a in answers] or [np.empty(0, _ANSWER)])
        answer = answer[np.argsort(answer["place"])]
        _, first, which, times = np.unique(
            self.running.hashes(places, places + self.gram), return_index=True, return_inverse=True, return_counts=True
        )
        own = places[first]
        source, there, tied = np.full(len(own), self.number), own.copy(), times > 1
        if len(answer):
            found = np.minimum(np.searchsorted(answer["place"], own), len(answer) - 1)
            met = answer["place"][found] == own
            source[met], there[met] = answer["slice"][found[met]], answer["there"][found[met]]
            tied |= met
        source, there, tied = source[which], there[which], tied[which]
        earlier = (source != self.number) | (there != places)
        doc = np.searchsorted(self.offsets, places, "right")
        joined = np.zeros(len(places), bool)
        joined[1:] = (
            earlier[1:]
            & earlier[:-1]
            & (doc[1:] == doc[:-1])
            & (source[1:] == source[:-1])
            & (there[1:] - places[1:] == there[:-1] - places[:-1])
            & (np.diff(places) < self.gram)
        )
        starts = np.flatnonzero(earlier & ~joined)
        lasts = np.flatnonzero(earlier & ~np.append(joined[1:], False))
        low, high = places[starts], places[lasts] + self.gram - self.length + 1
        np.add.at(known, low[high > low], 1)
        np.add.at(known, high[high > low], -1)
        near = places[tied]
        np.add.at(open_, np.maximum(near + self.gram - self.length, self.offsets[doc[tied] - 1]), 1)
        np.add.at(open_, near + 1, -1)
        known = np.cumsum(known[:-1]) > 0
        fits = np.arange(len(self.data)) + self.length <= self.ends
        return known, (np.cumsum(open_[:-1]) > 0) & ~known & fits

    def removed(self, known: np.ndarray, left: np.ndarray, repeated: list[bytes]) -> np.ndarray:
        """Which bytes are inside a repeated string."""
        starts = known.copy()
        places = np.flatnonzero(left)
        if len(places):
            _, first = np.unique(self.running.hashes(places, places + self.length), return_index=True)
            again = np.ones(len(places), bool)
            again[first] = False
            starts[places[again]] = True
        for places in repeated:
            starts[_unpack(places, np.uint32)] = True
        at = np.flatnonzero(starts)
        edges = np.zeros(len(self.data) + 1, np.int32)
        edges[at] += 1
        edges[at + self.length] -= 1
        return np.cumsum(edges[:-1]) > 0


_ANSWER = np.dtype([("place", np.int64), ("slice", np.int64), ("there", np.int64)])


def _frame(data: bytes) -> np.ndarray:
    return np.frombuffer(len(data).to_bytes(4, "little") + data, np.uint8)


def _slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            for row, data, offsets in text_slices(batch.column("text").take(pa.array(order)), slice_bytes):
                own = ids[row : row + len(offsets) - 1]
                body = zstandard.compress(data.tobytes(), 6)
                yield pa.RecordBatch.from_pydict(
                    {"ids": [own.tobytes()], "lengths": [np.diff(offsets).tobytes()], "body": [body]},
                    schema=pa.schema([(n, pa.binary()) for n in ("ids", "lengths", "body")]),
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _SLICES)
    return staged(rows.select(F.monotonically_increasing_id().alias("slice"), "*"), "text-slices")


def _table(rows: Iterator[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * 4
    kinds = {"bucket": pa.int32(), "slice": pa.int64(), "keys": pa.binary(), "places": pa.binary()}
    return pa.table({name: pa.array(list(c), kind) for (name, kind), c in zip(kinds.items(), columns)})


def _sort_bucket(sources: bool):
    """Sort one bucket; tell each slice which of its strings are repeated, and where each occurs first if ``sources``."""

    def run(table: pa.Table) -> pa.Table:
        keys, ids, places, slices = [], [], [], []
        for number, own, packed in zip(*(table.column(c).to_pylist() for c in ("slice", "keys", "places"))):
            keys.append(np.frombuffer(own, np.uint64))
            size = int.from_bytes(packed[:4], "little")
            places.append(_unpack(packed[4 : 4 + size], np.uint32))
            ids.append(_unpack(packed[8 + size :], np.int64))
            slices.append(np.full(len(keys[-1]), number))
        keys, ids, places, slices = map(np.concatenate, (keys, ids, places, slices))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        tied = order[np.append(same, False) | np.insert(same, 0, False)]
        tied = tied[np.lexsort((places[tied], slices[tied], ids[tied], keys[tied]))]
        new = np.ones(len(tied), bool)
        new[1:] = keys[tied[1:]] != keys[tied[:-1]]
        first = tied[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(tied) else tied
        if not sources:
            tied, first = tied[~new], first[~new]
        order = np.lexsort((places[tied], slices[tied]))
        tied, first = tied[order], first[order]
        bounds = np.flatnonzero(np.diff(slices[tied], prepend=-1, append=-1))
        numbers, data = [], []
        for low, high in zip(bounds[:-1], bounds[1:]):
            own, origin = tied[low:high], first[low:high]
            numbers.append(int(slices[own[0]]))
            if sources:
                answer = np.empty(len(own), _ANSWER)
                answer["place"], answer["slice"], answer["there"] = places[own], slices[origin], places[origin]
                data.append(zstandard.compress(answer.tobytes(), 3))
            else:
                data.append(_pack(places[own]))
        return pa.table({"slice": pa.array(numbers, pa.int64()), "sources": pa.array([sources] * len(data), pa.bool_()), "data": pa.array(data, pa.binary())})

    return run


def remove_repeats(docs: DataFrame, length: int = 100, slice_bytes: int = 1 << 20, bucket_bytes: int = 1 << 24) -> DataFrame:
    """What is left of each document without strings of ``length`` bytes that also start earlier.

    Earlier means under a smaller ``doc_id``, or further ahead in the same text;
    null ids come last, and rows with one id stand in a fixed order.  Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (removed stretches) and ``kept``
    (the remaining UTF-8 bytes), one row for each row of ``docs``; a null text is
    empty.  Texts are handled in slices of about ``slice_bytes``, or one text if
    it is longer, and each bucket has the suffixes of about ``bucket_bytes``.
    """
    slices = _slices(docs, slice_bytes)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // bucket_bytes

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = _Slice(row["slice"], row["ids"], row["lengths"], row["body"], length)
                if len(places := own.cover()):
                    yield from _table(own.requests(places, own.gram, buckets)).to_batches()

    def restored(left: pa.Table, right: pa.Table) -> tuple[_Slice, np.ndarray, np.ndarray, list[bytes]]:
        row = left.to_pylist()[0]
        answers = list(zip(right.column("sources").to_pylist(), right.column("data").to_pylist()))
        own = _Slice(row["slice"], row["ids"], row["lengths"], row["body"], length)
        known, left_over = own.settled([zstandard.decompress(data) for sources, data in answers if sources])
        return own, known, left_over, [data for sources, data in answers if not sources]

    def ask_rest(left: pa.Table, right: pa.Table) -> pa.Table:
        own, _, left_over, _ = restored(left, right)
        places = np.flatnonzero(left_over)
        return _table(own.requests(places, length, buckets) if len(places) else iter(()))

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        own, known, left_over, repeated = restored(left, right)
        gone = own.removed(known, left_over, repeated)
        found = []
        for doc, (low, high) in enumerate(zip(own.offsets[:-1], own.offsets[1:])):
            out = gone[low:high]
            spans = int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1))
            found.append((None if own.ids[doc] == _NO_ID else int(own.ids[doc]), len(out), int(out.sum()), spans, own.data[low:high][~out].tobytes()))
        kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        return pa.table({name: pa.array(list(c), kind) for (name, kind), c in zip(kinds.items(), zip(*found))})

    answer = "slice long, sources boolean, data binary"
    ranked = staged(slices.mapInArrow(ask, _REQUEST).groupBy("bucket").applyInArrow(_sort_bucket(True), answer), "cover-ranks")
    by_slice = slices.groupBy("slice")
    rest = by_slice.cogroup(ranked.groupBy("slice")).applyInArrow(ask_rest, _REQUEST)
    repeated = staged(rest.groupBy("bucket").applyInArrow(_sort_bucket(False), answer), "repeated-suffixes")
    return by_slice.cogroup(ranked.unionByName(repeated).groupBy("slice")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without strings of 100 bytes that occur earlier."""
    found = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
