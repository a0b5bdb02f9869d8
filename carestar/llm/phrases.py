"""Cut passages that occur earlier in the corpus, located with Aho-Corasick automata.

Texts are kept in slices, and a window is a fixed number of words in a row.

1. A short anchor is chosen in every window by content, so equal windows have equal
   anchors.  Only windows whose anchor occurs again can be repeated.
2. Hashes of those windows meet in buckets, which tell each slice where its
   windows occur first.  Windows in a row that point to a row of first places are one passage.
3. The passages' texts are fetched from where they occur first.  Each slice compiles one
   automaton, of the first window of every passage that concerns it, and streams its documents
   through it.  At each match the text itself is compared with the passage, so a hash
   alone never removes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, staged
from carestar.llm.hashing import EXACT, NON_SPACE, Running, mix, word_bounds

_NO_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.dtype([("place", np.int64), ("source", np.int64), ("there", np.int64)])


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each ``words`` values in a row."""
    out = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        out = out * _STEP + hashes[k : k + len(out)]
    return mix(out)


def _extreme(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` values in a row."""
    out = values[: max(0, len(values) - width + 1)].copy()
    for k in range(1, width):
        best(out, values[k : k + len(out)], out=out)
    return out


class _Slice:
    """Some texts in the order of their ids, with one blank before, between and after the words of each."""

    def __init__(self, number: int, ids: bytes, lengths: bytes, body: bytes):
        self.number = number
        self.ids = np.frombuffer(ids, np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(np.frombuffer(lengths, np.int64))])
        self.data = zstandard.decompress(body)
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends, self.bounds = word_bounds(self.bytes, self.offsets, NON_SPACE)

    def windows(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word of every window, the hashes of all words, and the anchor of every window."""
        hashes = Running(self.bytes, EXACT).hashes(self.starts, self.ends)
        texts = np.repeat(self.bounds[1:], np.diff(self.bounds))
        places = np.flatnonzero(np.arange(len(hashes)) + words <= texts)
        return places, hashes, _extreme(_runs(hashes, words // 2), words - words // 2 + 1, np.minimum)[places]

    def anchors(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """All anchors once, and those that are chosen at two places or more of this slice."""
        places, hashes, least = self.windows(words)
        grams, width = _runs(hashes, words // 2), words - words // 2 + 1
        chosen = np.zeros(len(grams) + width - 1, np.uint64)
        chosen[places + width - 1] = least
        at = np.flatnonzero(grams == _extreme(np.append(chosen, np.zeros(width - 1, np.uint64)), width, np.maximum)[: len(grams)])
        anchors, times = np.unique(grams[at], return_counts=True)
        return anchors, anchors[times > 1]


def _slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in texts], np.int64).tobytes()
            values = (np.array(ids, np.int64).tobytes(), lengths, zstandard.compress(b"".join(texts), 6))
            return pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in values], names=["ids", "lengths", "body"])

        for batch in batches:
            known = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            ids, texts, size = [], [], 0
            for row in np.argsort(known, kind="stable").tolist():
                words = (batch.column("text")[row].as_py() or "").encode().split()
                ids.append(known[row])
                texts.append(b" " + b" ".join(words) + b" " if words else b"")
                size += len(texts[-1])
                if size >= slice_bytes:
                    yield packed()
                    ids, texts, size = [], [], 0
            if ids:
                yield packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "ids binary, lengths binary, body binary")
    return rows.select(F.monotonically_increasing_id().alias("slice"), "*")


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions in ``keys`` that belong to each bucket."""
    bucket = (keys >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    yield from zip(numbers.tolist(), np.split(order, starts[1:]))


def _table(rows: list[tuple], **kinds: pa.DataType) -> pa.Table:
    return pa.table({name: pa.array([r[n] for r in rows], kind) for n, (name, kind) in enumerate(kinds.items())})


def _slice_of(table: pa.Table) -> _Slice:
    return _Slice(**{("number" if k == "slice" else k): v for k, v in table.slice(0, 1).to_pylist()[0].items()})


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def _met_again(table: pa.Table) -> pa.Table:
    """Of one bucket's anchors, those in two slices or more, for each slice that has them."""
    slices = table.column("slice").to_pylist()
    keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    every, times = np.unique(np.concatenate(keys), return_counts=True)
    again = every[times > 1]
    found = [(number, own[np.isin(own, again, assume_unique=True)].tobytes()) for number, own in zip(slices, keys)]
    return _table([f for f in found if f[1]], slice=pa.int64(), keys=pa.binary())


def _first_places(table: pa.Table) -> pa.Table:
    """Of one bucket's windows, where those that are not the first of their kind occur first, for each slice."""
    columns = [table.column(c).to_pylist() for c in ("slice", "keys", "ids", "places")]
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in columns[1]])
    ids, places = (np.concatenate([_unpack(v) for v in column]) for column in columns[2:])
    slices = np.repeat(columns[0], [len(k) // 8 for k in columns[1]])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    tied = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    tied = tied[np.lexsort((places[tied], slices[tied], ids[tied], keys[tied]))]
    new = np.ones(len(tied), bool)
    new[1:] = keys[tied[1:]] != keys[tied[:-1]]
    first = tied[np.flatnonzero(new)[np.cumsum(new) - 1]][~new]
    later = tied[~new]
    order = np.lexsort((places[later], slices[later]))
    later, first = later[order], first[order]
    found = np.empty(len(later), _PLACE)
    found["place"], found["source"], found["there"] = places[later], slices[first], places[first]
    numbers, starts = np.unique(slices[later], return_index=True)
    rows = [(n, False, zstandard.compress(f.tobytes(), 3)) for n, f in zip(numbers.tolist(), np.split(found, starts[1:]))]
    return _table(rows, slice=pa.int64(), local=pa.bool_(), data=pa.binary())


def _passages(table: pa.Table) -> pa.Table:
    """The passages of one slice that occur earlier: where each begins first, and its number of windows."""
    number, parts = table.column("slice")[0].as_py(), {False: [np.empty(0, _PLACE)], True: [np.empty(0, _PLACE)]}
    for local, data in zip(table.column("local").to_pylist(), table.column("data").to_pylist()):
        parts[local].append(np.frombuffer(zstandard.decompress(data), _PLACE))
    found, again = (np.concatenate(parts[local]) for local in (False, True))
    found = found[np.argsort(found["place"])]
    if len(found) and len(again):  # a window that this slice has had before occurs first where that one does
        at = np.minimum(np.searchsorted(found["place"], again["there"]), len(found) - 1)
        known = found["place"][at] == again["there"]
        again["source"][known], again["there"][known] = found["source"][at[known]], found["there"][at[known]]
    found = np.concatenate([found, again])
    found = found[np.argsort(found["place"])]
    joined = (np.diff(found["place"]) == 1) & (np.diff(found["there"]) == 1) & (np.diff(found["source"]) == 0)
    starts = np.flatnonzero(np.concatenate([[True], ~joined])[: len(found)])
    runs = np.diff(np.append(starts, len(found)))
    order = np.lexsort((-runs, found["there"][starts], found["source"][starts]))
    source, there, runs = found["source"][starts][order], found["there"][starts][order], runs[order]
    longest = np.ones(len(order), bool)
    longest[1:] = (source[1:] != source[:-1]) | (there[1:] != there[:-1])
    columns = {"source": source[longest], "place": there[longest], "windows": runs[longest]}
    return pa.table({"slice": np.full(int(longest.sum()), number), **columns})


def _repeated(own: _Slice, passages: list[dict], words: int) -> np.ndarray:
    """Which words of a slice are inside one of ``passages`` at any place but the first."""
    automaton = ahocorasick.Automaton()
    for passage in passages:
        text = passage["text"].decode("latin-1")  # one character for each byte
        head = passage["head"]
        here = own.starts[passage["place"]] - 1 if passage["source"] == own.number else -1
        automaton.add_word(text[:head], (head, text, int(here)))
    edges = np.zeros(len(own.starts) + 1, np.int64)
    if not passages:
        return edges[:-1] > 0
    automaton.make_automaton()
    for low, high in zip(own.offsets[:-1].tolist(), own.offsets[1:].tolist()):
        text, done, spans = own.data[low:high].decode("latin-1"), 0, []
        for last, (head, passage, first) in automaton.iter(text):
            at = last - head + 1
            if low + at == first or not text.startswith(passage[: max(head, done - at)], at):
                continue
            same = _common(text, at, passage, max(head, done - at))
            done = at + passage.rfind(" ", 0, same) + 1
            spans.append((at, done))
        if spans:
            spans = np.array(spans) + low
            np.add.at(edges, np.searchsorted(own.starts, spans[:, 0]), 1)
            np.add.at(edges, np.searchsorted(own.starts, spans[:, 1] - 1), -1)
    return np.cumsum(edges[:-1]) > 0


def _common(text: str, at: int, passage: str, known: int) -> int:
    """How many characters of ``passage`` stand in ``text`` from ``at`` on; at least ``known`` do."""
    if text.startswith(passage, at):
        return len(passage)
    low, high = known, len(passage)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if text.startswith(passage[low:middle], at + low) else (low, middle)
    return low


def remove_repeated_passages(docs: DataFrame, words: int = 20, slice_bytes: int = 1 << 20, bucket_bytes: int = 1 << 25) -> DataFrame:
    """What is left of each document without passages of ``words`` words or more that also start earlier.

    Words stand between white space and are compared exactly.  Earlier means under
    a smaller ``doc_id``, or further ahead in the same text; null ids come last, and rows
    with one id stand in a fixed order.  Returns ``doc_id, n_words, n_removed`` and ``kept``, the
    remaining words with one blank between them, for each row of ``docs``; a null text is empty.

    Texts are handled in slices of about ``slice_bytes``, or one text if it is
    longer, and each bucket has the windows of about ``bucket_bytes``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // bucket_bytes
    # Three steps read the slices together with what concerns them; dealt out once, they stay where they are.
    slices = _slices(docs, slice_bytes).repartition(1 + total // (8 * slice_bytes), "slice").persist(StorageLevel.DISK_ONLY)
    by_slice = slices.groupBy("slice")

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = _slice_of(pa.Table.from_batches([batch.slice(row, 1)]))
                anchors, _ = own.anchors(words)
                rows = [(bucket, own.number, anchors[at].tobytes()) for bucket, at in _dealt(anchors, buckets)]
                yield from _table(rows, bucket=pa.int64(), slice=pa.int64(), keys=pa.binary()).to_batches()

    def ask_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        own, rows = _slice_of(left), []
        places, hashes, anchors = own.windows(words)
        again = np.concatenate([own.anchors(words)[1], *(np.frombuffer(k, np.uint64) for k in right.column("keys").to_pylist())])
        places = places[np.isin(anchors, again)]
        keys = _runs(hashes, words)[places]
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        later = np.flatnonzero(first[which] != np.arange(len(places)))
        if len(later):
            local = np.empty(len(later), _PLACE)
            local["place"], local["source"], local["there"] = places[later], own.number, places[first[which[later]]]
            rows.append((None, own.number, None, None, None, zstandard.compress(local.tobytes(), 3)))
        order = np.argsort(first)
        keys, places = keys[order], places[first[order]]
        ids = own.ids[np.searchsorted(own.bounds, places, "right") - 1]
        for bucket, at in _dealt(keys, buckets):
            rows.append((bucket, own.number, keys[at].tobytes(), _pack(ids[at]), _pack(places[at]), None))
        kinds = {"keys": pa.binary(), "ids": pa.binary(), "places": pa.binary(), "data": pa.binary()}
        return _table(rows, bucket=pa.int64(), slice=pa.int64(), **kinds)

    def fetch(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(right):
            return _table([], source=pa.int64(), place=pa.int64(), head=pa.int64(), text=pa.binary())
        own, rows = _slice_of(left), []
        for place, windows in zip(right.column("place").to_pylist(), right.column("windows").to_pylist()):
            start = own.starts[place] - 1
            head, end = (int(own.ends[place + n + words - 2]) + 1 for n in (1, windows))
            rows.append((own.number, place, head - int(start), own.data[start:end]))
        return _table(rows, source=pa.int64(), place=pa.int64(), head=pa.int64(), text=pa.binary())

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        own, rows = _slice_of(left), []
        gone = _repeated(own, right.to_pylist(), words)
        for doc, (low, high) in enumerate(zip(own.bounds[:-1].tolist(), own.bounds[1:].tolist())):
            text, out = own.data[own.offsets[doc] : own.offsets[doc + 1]], gone[low:high]
            if out.any():
                kept = b" ".join(word for word, cut_out in zip(text.split(), out.tolist()) if not cut_out)
            else:
                kept = text[1:-1]
            rows.append((None if own.ids[doc] == _NO_ID else int(own.ids[doc]), high - low, int(out.sum()), kept.decode()))
        return _table(rows, doc_id=pa.int64(), n_words=pa.int64(), n_removed=pa.int64(), kept=pa.string())

    anchors = slices.mapInArrow(ask_anchors, "bucket long, slice long, keys binary").groupBy("bucket")
    recurring = anchors.applyInArrow(_met_again, "slice long, keys binary")
    asked = by_slice.cogroup(recurring.groupBy("slice")).applyInArrow(
        ask_windows, "bucket long, slice long, keys binary, ids binary, places binary, data binary"
    )
    asked = staged(asked, "repeated-windows")
    answers = asked.where("bucket is not null").groupBy("bucket").applyInArrow(_first_places, "slice long, local boolean, data binary")
    answers = answers.unionByName(asked.where("bucket is null").select("slice", F.lit(True).alias("local"), "data"))
    wanted = staged(
        answers.groupBy("slice").applyInArrow(_passages, "slice long, source long, place long, windows long"), "repeated-passages"
    )
    longest = wanted.groupBy(F.col("source").alias("slice"), "place").agg(F.max("windows").alias("windows"))
    texts = by_slice.cogroup(longest.groupBy("slice")).applyInArrow(fetch, "source long, place long, head long, text binary")
    passages = wanted.drop("windows").join(texts, ["source", "place"])
    return by_slice.cogroup(passages.groupBy("slice")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without runs of 20 words that occur earlier."""
    found = remove_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
