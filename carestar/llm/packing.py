"""Pack documents into fixed-length token sequences, written as binary id rows.

Documents become token ids with an end marker, and one longer than a sequence is
split into pieces that together hold every token.  Pieces go into sequences by
best-fit decreasing: the longest first, each into the fullest sequence that still
has room.  A segment tree over free capacity finds that sequence.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, tidy
from carestar.llm.hashing import EXACT, NON_SPACE, Running, text_slices

#: Split pattern of the byte-level vocabularies that come as rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Tokens:
    """Token ids of whole batches; each distinct word is encoded once and remembered.

    A lone blank between two words always starts a token, so text cut there has
    the tokens of the uncut text.
    """

    def __init__(self, ranks: dict[bytes, int], remembered: int = 100_000):
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts, self.used = [0], 0

    def _learn(self, word: bytes) -> None:
        ids = self.encode(word.decode())
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.starts.append(self.used)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of several texts, and where each text starts among them."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        solid = NON_SPACE[data]
        before = solid & (data < 0x80)
        before[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)  # two-byte letters, no wide blank
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 0x20) & before[:-2] & solid[2:]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        hashes = Running(data, EXACT).hashes(edges[:-1], edges[1:])
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.remembered:
            self._forget()
        raw, places = data.tobytes(), np.empty(len(distinct), np.int64)
        for n, (word, at) in enumerate(zip(distinct.tolist(), first.tolist())):
            place = self.known.get(word)
            if place is None:
                place = self.known[word] = len(self.starts) - 1
                self._learn(raw[edges[at] : edges[at + 1]])
            places[n] = place
        starts = np.array(self.starts)
        own = places[which]
        lengths = starts[own + 1] - starts[own]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts[own] - (ends - lengths), lengths)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(edges, offsets)]


class _Room:
    """Open sequences by free capacity; a segment tree finds the tightest one that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # sequences open below each tree node
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, sequence: int, free: int) -> None:
        if free:
            self.at[free].append(sequence)
            self._count(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least capacity of ``need`` or more, and that capacity."""
        node = self.leaves + need
        while not self.open[node]:
            while node & 1:  # a right child: everything larger is further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.at[free].pop(), free


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Which pieces go into each sequence, longest piece first; ties keep their order."""
    room, sequences = _Room(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        sequence, free = room.take(need) or (len(sequences), capacity)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        room.put(sequence, free - need)
    return sequences


_SCHEMA = (
    "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, pieces array<int>, last_pieces array<boolean>"
)


def pack_documents(
    docs: DataFrame, ranks: dict[bytes, int], length: int = 2048, end_id: int | None = None, buffer_tokens: int = 1 << 20
) -> DataFrame:
    """Pack the ``text`` of every row of ``docs`` (with ``doc_id``) into sequences of ``length`` tokens.

    One row per sequence: ``sequence`` (its number), ``input_ids`` and
    ``position_ids`` (``length`` little-endian integers each, of 2 bytes if all
    ids fit, else 4), ``cu_seqlens`` (where segments start, and the end of the
    last), and for each segment ``doc_ids``, ``pieces`` (0, 1, ... in a split
    document) and ``last_pieces``.  Positions start from 0 in each segment.
    Every document ends with ``end_id``, by default the first id that the
    vocabulary leaves free, which also pads; a null or empty text is that marker
    alone.  Each task packs about ``buffer_tokens`` tokens at a time.
    """
    end = max(ranks.values()) + 1 if end_id is None else end_id
    kind = np.dtype("<u2") if max(end, length, max(ranks.values())) < 1 << 16 else np.dtype("<u4")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def packed(buffer: list[tuple[int | None, int, bool, np.ndarray]]) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(6)]
        for chosen in best_fit(np.array([len(p[3]) for p in buffer]), length):
            ids, places = np.full(length, end, kind), np.zeros(length, kind)
            bounds = [0]
            for piece in chosen:
                own = buffer[piece][3]
                at = bounds[-1]
                ids[at : at + len(own)] = own
                places[at : at + len(own)] = np.arange(len(own))
                bounds.append(at + len(own))
            row = (ids.tobytes(), places.tobytes(), bounds, *([buffer[p][k] for p in chosen] for k in range(3)))
            for column, value in zip(columns, row):
                column.append(value)
        kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()))
        names = ("input_ids", "position_ids", "cu_seqlens", "doc_ids", "pieces", "last_pieces")
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, buffer, held = Tokens(shared.value), [], 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, data, offsets in text_slices(batch.column("text")):
                ids, starts = tokens.of(data, offsets)
                for doc, (first, after) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist()), row):
                    own = np.append(ids[first:after], end).astype(kind)
                    for piece, at in enumerate(range(0, len(own), length)):
                        buffer.append((doc_ids[doc], piece, at + length >= len(own), own[at : at + length]))
                        held += len(buffer[-1][3])
                        if held >= buffer_tokens:
                            yield packed(buffer)
                            buffer, held = [], 0
        if buffer:
            yield packed(buffer)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tidy(run), _SCHEMA)
    return rows.select(F.monotonically_increasing_id().alias("sequence"), "*")


def tokenizer_ranks(file: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """The ranks in ``file`` of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_ranks())
