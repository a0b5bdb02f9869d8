"""Benchmark decontamination with generalised suffix automata.

1. Every window of words of the benchmark items has a hash, and a Bloom filter holds
   them all.  Each text is read once, and asks for the windows that the filter knows.
2. Those windows meet the items' own, so each slice of texts is told the passages of
   items that concern it.
3. An automaton holds every run of words of these passages.  Reading a document word
   by word, it knows at each word how many words back the text still runs along some
   passage.  Words in a run of at least ``window`` words are hit.

The work grows with the texts and with the items, not with the product of both.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, set_aside, staged, tidy
from carestar.llm.hashing import ALPHANUMERIC, FOLDED, Running, mix, text_slices, word_bounds

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = 1 << 18  # bits in one segment of the filter
_SEGMENT_WINDOWS = _SEGMENT // 32  # so about one in 100,000 unknown windows passes
_MAX_SEGMENTS = 2048  # 64 MB; of more windows, more unknown ones pass, and find no partner later


class SuffixAutomaton:
    """All runs of words of several passages; words are numbered by ``vocabulary``, their sorted hashes.

    Each passage comes with the ids of the items that have its first window, its second, and so on.
    One shorter than ``window`` words is a whole item, and hit only as a whole.
    """

    def __init__(self, passages: list[tuple[list[list[str]], list[int]]], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.array(words, np.int64) for _, words in passages]))
        self.shortest = min(min(len(words), window) for _, words in passages)
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        ends: list[tuple[int, list[str]]] = []  # state at the end of each window, and its items
        wholes: list[tuple[int, list[str], int]] = []
        for items, words in passages:
            last = 0
            for n, word in enumerate(np.searchsorted(self.vocabulary, words).tolist(), 1):
                last = self._extend(last, word)
                if n >= window:
                    ends.append((last, items[n - window]))
            if len(words) < window:
                wholes.append((last, items[0], len(words)))
        self.items: dict[int, set[str]] = {}  # by state: items with the window that ends there
        for state, items in ends:
            self.items.setdefault(self._suffix(state, window), set()).update(items)
        self.whole: dict[int, tuple[int, set[str]]] = {}  # by state: length and names of short items
        for state, items, n in wholes:
            self.whole.setdefault(self._suffix(state, n), (n, set()))[1].update(items)
        self.nearest = [0] * len(self.link)  # the next shorter state at which a short item ends
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.nearest[state] = up if up in self.whole else self.nearest[up]

    def _suffix(self, state: int, n: int) -> int:
        """The state of the last ``n`` words of what leads to ``state``."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def _copy(self, source: int, length: int) -> int:
        self.next.append(dict(self.next[source]))
        self.length.append(length)
        self.link.append(self.link[source])
        self.link[source] = len(self.link) - 1
        return self.link[source]

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: int) -> int:
        if (there := self.next[last].get(word)) is not None:
            if self.length[there] == self.length[last] + 1:
                return there
            own = self._copy(there, self.length[last] + 1)
            self._redirect(last, word, there, own)
            return own
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            there = self.next[state][word]
            if self.length[there] != self.length[state] + 1:
                own = self._copy(there, self.length[state] + 1)
                self._redirect(state, word, there, own)
                there = own
            self.link[new] = there
        return new

    def read(self, words: list[int], hit: np.ndarray, found: set[str]) -> None:
        """Mark in ``hit`` the words of all windows in ``words``, and add their items to ``found``."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            if matched >= self.window:
                hit[at - self.window : at] = True
                found |= self.items[self._suffix(state, self.window)]
            if self.whole:
                short = state
                while short:
                    if short in self.whole and self.whole[short][0] <= matched:
                        n, names = self.whole[short]
                        hit[at - n : at] = True
                        found |= names
                    short = self.nearest[short]

    def stretches(self, hashes: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """The stretches of known words of one text that are long enough for a window: (first word, word numbers).

        The automaton falls back to its start at any other word, so these are all it needs to read.
        """
        numbers = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        edges = np.flatnonzero(np.diff((self.vocabulary[numbers] == hashes).astype(np.int8), prepend=0, append=0))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                yield start, numbers[start:end].tolist()


def _windows(hashes: np.ndarray, bounds: np.ndarray, sizes: Collection[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of ``sizes``, the first words of all windows of so many words, and a hash of each; none crosses texts."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    sums = np.zeros(len(hashes), np.uint64)
    for n in range(1, min(max(sizes, default=0), len(hashes)) + 1):
        sums = sums[: len(hashes) - n + 1] * _STEP + hashes[n - 1 :]
        if n in sizes:
            first = np.flatnonzero(np.arange(n, len(hashes) + 1) <= ends[: len(sums)])
            yield n, first, mix(sums[first]).view(np.int64)


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every window of ``items``, or the whole of a shorter one: its ``key``, its ``words``, and ``at`` which word of ``item`` it begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                starts, ends, bounds = word_bounds(data, offsets, ALPHANUMERIC)
                hashes = Running(data, FOLDED).hashes(starts, ends)
                own = np.minimum(np.diff(bounds), window)
                for n, first, keys in _windows(hashes, bounds, set(own[own > 0].tolist())):
                    texts = np.searchsorted(bounds, first, "right") - 1
                    whole = own[texts] == n  # a shorter run of a longer item is no window
                    first, keys, texts = first[whole], keys[whole], texts[whole]
                    words = np.lib.stride_tricks.sliding_window_view(hashes.view(np.int64), n)[first].ravel()
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, n), pa.int32()), pa.array(words))
                    ids, item = (batch.column(c).take(pa.array(row + texts)) for c in ("item_id", "item"))
                    columns = [pa.array(keys), lists, item, pa.array(first - bounds[texts]), ids]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "words", "item", "at", "item_id"])

    rows = items.select("item_id", "text", F.xxhash64("text").alias("item"))
    return rows.mapInArrow(tidy(run), "key long, words array<long>, item long, at long, item_id string")


def _bit(keys: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th of the eight bits that stand for each key in its segment."""
    return ((keys >> 20) + k * ((keys >> 40) | 1)) & (_SEGMENT - 1)


def _filter(windows: DataFrame, segments: int) -> tuple[np.ndarray, set[int]]:
    """A Bloom filter of the windows' keys, one row for each segment, and how many words windows have."""

    def segment(table: pa.Table) -> pa.Table:
        keys, bits = table.column("key").to_numpy(), np.zeros(_SEGMENT, bool)
        for k in range(8):
            bits[_bit(keys, k)] = True
        sizes = pa.array([np.unique(table.column("size")).tolist()], pa.list_(pa.int32()))
        return pa.table({"segment": table.column("segment")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()], "sizes": sizes})

    keys = windows.select(F.pmod("key", F.lit(segments)).alias("segment"), "key", F.size("words").alias("size")).distinct()
    filled = keys.groupBy("segment").applyInArrow(segment, "segment long, bits binary, sizes array<int>").collect()
    bits = np.zeros((segments, _SEGMENT // 8), np.uint8)
    for row in filled:
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits, {size for row in filled for size in row["sizes"]}


def _passing(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the keys that the filter knows, and of a few others."""
    at, segments = np.arange(len(keys)), keys % len(bits)
    for k in range(8):
        bit = _bit(keys[at], k)
        at = at[bits[segments[at], bit >> 3] >> (bit & 7) & 1 > 0]
    return at


def _asking(shared):
    """Count the words of each text, and note in ``_keys`` which windows it may share with items; ``_slice`` is the id of its slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, sizes = shared.value
        for batch in batches:
            asked, counts = [None] * len(batch), np.zeros(len(batch), np.int64)
            slices = batch.column("_slice").to_numpy().copy()
            for row, data, offsets in text_slices(batch.column("text")):
                starts, ends, bounds = word_bounds(data, offsets, ALPHANUMERIC)
                counts[row : row + len(bounds) - 1] = np.diff(bounds)
                slices[row : row + len(bounds) - 1] = slices[row]
                for _, first, keys in _windows(Running(data, FOLDED).hashes(starts, ends), bounds, sizes):
                    at = _passing(keys, bits)
                    for text, key in zip((np.searchsorted(bounds, first[at], "right") - 1 + row).tolist(), keys[at].tolist()):
                        asked[text] = asked[text] or []
                        asked[text].append(key)
            new = {"_keys": pa.array(asked, pa.list_(pa.int64())), "_slice": pa.array(slices), "n_words": pa.array(counts)}
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns)], names=batch.schema.names)

    return run


def _passages(windows: pa.Table, window: int, block_words: int) -> Iterator[list[tuple[list[list[str]], list[int]]]]:
    """Windows that follow each other in an item joined to passages, in blocks of about ``block_words`` words."""
    block, size = [], 0
    for row in windows.select(["item", "at", "words", "items"]).sort_by([("item", "ascending"), ("at", "ascending")]).to_pylist():
        words = row["words"]
        if block and len(words) == window <= len(block[-1][1]) and block[-1][1][len(block[-1][1]) - window + 1 :] == words[:-1]:
            words = words[-1:]
            block[-1][0].append(row["items"])
            block[-1][1].extend(words)
        else:
            block.append(([row["items"]], words))
        size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


class _Text:
    """One document's words, which of them are hit, and by which items."""

    def __init__(self, text: str):
        self.data = text.encode()
        data = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends, _ = word_bounds(data, np.array([0, len(data)]), ALPHANUMERIC)
        self.hashes = Running(data, FOLDED).hashes(self.starts, self.ends).view(np.int64)
        self.hit, self.items = np.zeros(len(self.starts), bool), set()

    def read(self, automaton: SuffixAutomaton) -> None:
        for first, numbers in automaton.stretches(self.hashes):
            automaton.read(numbers, self.hit[first : first + len(numbers)], self.items)

    def clean(self) -> str:
        """The text without each stretch of hit words."""
        edges = np.flatnonzero(np.diff(self.hit.astype(np.int8), prepend=0, append=0))
        kept, at = [], 0
        for first, after in zip(edges[::2], edges[1::2]):
            kept.append(self.data[at : self.starts[first]])
            at = self.ends[after - 1]
        return b"".join([*kept, self.data[at:]]).decode()


def find_benchmark_words(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = 100_000) -> DataFrame:
    """Add what each document shares with benchmark items: ``n_words``, ``n_hit``, ``items`` and ``clean_text``.

    ``docs`` has ``text``; ``items`` has ``item_id`` and ``text``.  Words are runs
    of letters and digits, A-Z read as a-z.  ``n_hit`` counts the words inside
    any run of ``window`` words of an item, or inside a whole shorter item;
    ``items`` are the ids of those items, and ``clean_text`` is the text without
    each stretch of hit words.  Null texts have no words, and an item without an
    id hits words but is not listed.  Columns of ``docs`` with these names are
    replaced.

    An automaton holds about ``block_words`` words of passages; a slice of texts that
    shares more with the items is read by several, so memory stays bounded.
    """
    spark = docs.sparkSession
    benchmark = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    words = benchmark.agg(F.sum(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]++")))).first()[0] or 0
    windows = _item_windows(benchmark, window)
    shared = spark.sparkContext.broadcast(_filter(windows, min(_MAX_SEGMENTS, 1 + words // _SEGMENT_WINDOWS)))

    start = {"n_words": F.lit(0).cast("long"), "_slice": F.monotonically_increasing_id(), "_keys": F.lit(None).cast("array<long>")}
    texts = docs.drop("n_words", "n_hit", "items", "clean_text").withColumns(start)
    read = staged(texts.mapInArrow(tidy(_asking(shared)), texts.schema), "benchmark-words")
    untouched = read.where("_keys is null").drop("_slice", "_keys")
    nothing = {"items": F.lit(None).cast("array<string>"), "n_hit": F.lit(0).cast("long"), "clean_text": F.col("text")}
    untouched = untouched.withColumns(nothing)

    def mark(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [_Text(text) for text in left.column("text").to_pylist()]
        for block in _passages(right, window, block_words):
            automaton = SuffixAutomaton(block, window)
            for text in found:
                text.read(automaton)
        items = pa.array([sorted(text.items) if text.hit.any() else None for text in found], pa.list_(pa.string()))
        counts = pa.array([int(text.hit.sum()) for text in found], pa.int64())
        clean = pa.array([text.clean() for text in found], pa.string())
        return left.drop_columns(["_slice"]).append_column("items", items).append_column("n_hit", counts).append_column("clean_text", clean)

    asking = read.where("_keys is not null")
    asked = asking.select(F.col("_slice").alias("asking"), F.explode("_keys").alias("key")).distinct()
    place = F.min(F.struct("item", "at")).alias("place")
    known = windows.groupBy("key", "words").agg(place, F.collect_set("item_id").alias("items")).select("key", "words", "place.*", "items")
    told = asked.join(known, "key").groupBy("asking")
    return untouched.unionByName(asking.drop("_keys").groupBy("_slice").cogroup(told).applyInArrow(mark, untouched.schema))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Stretches of hit words are cut out of the text.  A document goes as a whole
    if more than ``max_coverage`` of its words are hit.
    """
    own, restored = set_aside(docs, "text", "n_chars")
    found = find_benchmark_words(own, items.select(F.lit(None).alias("item_id"), "text"), window)  # no need to know which items
    changed = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_hit") > 0, F.length("clean_text").cast("long")).otherwise(F.col("n_chars"))
    return restored(found.where(F.col("n_hit") <= max_coverage * F.col("n_words")).withColumns(changed))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold ten or more words in a row of a benchmark item, and how many of their words those are."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_benchmark_words(docs, read_table(spark, sf_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
