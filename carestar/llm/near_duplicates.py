"""Near-duplicate documents: MinHash bands propose pairs, signatures prune them, full sets decide.

A document is the set of its word shingles.  Documents with the same set are
one node.  Nodes that agree on a band of their MinHash signature are
candidates.  A candidate pair's signatures are compared batch by batch; after
each batch, Bayes' rule gives the chance that the pair is similar enough in
spite of what was seen, and pairs below ``miss`` are given up.  What survives is
compared on its full sets.

A large group of near copies is never compared pair by pair.  Each node of a
bucket is compared with one hub, a node that has much company in its buckets.  Two nodes that this leaves in different components can only be similar
if they share a shingle that the hub lacks, or if one of them is small; so they
meet again in much smaller buckets, one for each of the rarest such shingles.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, set_aside, staged, tidy
from carestar.llm.hashing import FOLDED, NON_SPACE, Running, mix, text_slices, word_bounds
from carestar.llm.words import text_pieces
from carestar.operators.components import connected_components, near_components

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
CENTRES = 2  # times that nodes meet again by the shingles that their hub lacks
BATCH = 32  # hashes compared between two looks at the posterior

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct runs of ``words`` words.

    Words stand between white space, A-Z read as a-z.  A text of fewer words is
    one shingle, and one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        starts, ends, bounds = word_bounds(data, offsets, NON_SPACE)
        hashes = Running(data, FOLDED).hashes(starts, ends)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * _PLACES[k]
        runs = mix(runs)
        for first, after in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if after - first >= words:
                yield np.unique(runs[first : after - words + 1])
            elif after > first:
                short = (hashes[first:after] * _PLACES[: after - first]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(after - first)], np.uint64))
            else:
                yield runs[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature: for each hash function, its smallest value over the set."""
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 512):
        values = (shingles[at : at + 512, None] * _FACTORS) >> np.uint64(32)
        np.minimum(least, values.min(axis=0).astype(np.uint32), out=least)
    return least


def fewest_matches(similarity: float, miss: float) -> list[int]:
    """For each batch of hashes, the fewest matches so far with which a pair stays.

    With every similarity equally likely at first, the chance that a pair with
    ``m`` matches in ``n`` hashes reaches ``similarity`` is the chance of at most
    ``m`` hits in ``n + 1`` draws at that rate.
    """
    fewest = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = (1 - similarity) ** (n + 1), 0
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with each text packed, plus the size, identity, signature and bands of its shingle set."""
    others = [c for c in docs.columns if c != "text"]
    schema = docs.select(
        *others,
        F.lit(None).cast("binary").alias("_text"),
        F.lit(0).cast("long").alias("_shingles"),
        F.lit(None).cast("binary").alias("_set"),
        F.lit(None).cast("binary").alias("_signature"),
        F.lit(None).cast("array<bigint>").alias("_bands"),
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in (b.slice(row, len(piece)) for b in batches for row, piece in text_pieces(b.column("text"))):
            texts, sizes, sets, signatures, bands = [], [], [], [], []
            for text, shingles in zip(batch.column("text"), shingle_sets(batch.column("text"), words)):
                text = text.as_py()
                texts.append(None if text is None else pack(text.encode()))
                sizes.append(len(shingles))
                if not len(shingles):
                    sets.append(None), signatures.append(None), bands.append(None)
                    continue
                own = signature(shingles)
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(own.tobytes())
                rows = (own.reshape(BANDS, ROWS).astype(np.uint64) * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64)
                bands.append(mix(rows + _PLACES[ROWS : ROWS + 1] * np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in others),
                    pa.array(texts, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(signatures, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=schema.names,
            )

    sketched = docs.mapInArrow(tidy(run), schema).withColumn("_row", F.monotonically_increasing_id())
    return staged(sketched, "shingle-sketches")


def _prune(fewest: list[int]):
    def matrix(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = matrix(batch.column("_x")), matrix(batch.column("_y"))
            alive, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for look, least in enumerate(fewest):
                part = slice(look * BATCH, (look + 1) * BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def _remembered_sets(words: int, most: int = 64):
    """A function from a node and its packed text to its shingle set; it keeps the latest sets, as hubs come often."""
    unpack = zstandard.ZstdDecompressor().decompress
    recent: OrderedDict[int, np.ndarray] = OrderedDict()

    def shingles(node: int, packed: pa.Scalar) -> np.ndarray:
        if node not in recent:
            recent[node] = next(shingle_sets(pa.array([unpack(packed.as_py()).decode()], pa.string()), words))
            if len(recent) > most:
                recent.popitem(last=False)
        recent.move_to_end(node)
        return recent[node]

    return shingles


def _confirm(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _remembered_sets(words)
        for batch in batches:
            linked = []
            for a, b, x, y in zip(*(batch.column(c) for c in ("a", "b", "_x", "_y"))):
                one, two = shingles(a.as_py(), x), shingles(b.as_py(), y)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _links(pairs: DataFrame, sketches: DataFrame, words: int, percent: int, miss: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough, as ``src`` and ``dst``."""

    def beside(rows: DataFrame, column: str) -> DataFrame:
        y = sketches.select(F.col("node").alias("b"), F.col(column).alias("_y"))
        x = sketches.select(F.col("node").alias("a"), F.col(column).alias("_x"))
        return rows.join(y, "b").join(x, "a").select("a", "b", "_x", "_y")

    likely = beside(pairs, "_signature").mapInArrow(tidy(_prune(fewest_matches(percent / 100, miss))), "a long, b long")
    linked = staged(beside(likely, "_text").mapInArrow(tidy(_confirm(words, percent)), "a long, b long"), "near-duplicate-links")
    return linked.select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _to_hubs(stars: DataFrame) -> DataFrame:
    return stars.select(F.col("node").alias("x"), F.col("hub").alias("y"))


def _shared(placed: DataFrame) -> DataFrame:
    """``placed`` without the buckets of one node, and with the number of nodes in the others as ``_n``."""
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    return staged(placed.join(sizes, "bucket"), "bucket-members")


def _rare_shingles(beside: DataFrame, percent: int) -> DataFrame:
    """Buckets of nodes beside one hub that share a shingle which the hub lacks.

    A node that is similar to another must share at least ``need`` of its
    ``others`` with it.  With all shingles in one order, rarest first, two such
    nodes have one in common among their first ``others - need + 1``.  So a
    passage that many texts quote brings together only those that consist of it.
    """
    unlike = F.explode(F.transform("outside", lambda shingle: F.xxhash64("hub", shingle)))
    need = F.greatest(F.lit(1), F.ceil(F.col("size") * percent / 100) - F.col("shared"))
    others = F.size("outside")
    members = _shared(beside.select(unlike.alias("bucket"), "node", "hub", others.alias("own"), (others - need + 1).alias("_first")))
    same = Window.partitionBy("node", "hub")
    alone = F.col("own") - F.count("*").over(same)
    ranked = members.withColumn("_rank", alone + F.row_number().over(same.orderBy("_n", "bucket")))
    return ranked.where("_rank <= _first").select("bucket", "node", "own", "_n")


def _stars(members: DataFrame) -> DataFrame:
    """``bucket, node`` with a ``hub`` for each bucket.

    The hub is the member that has most company on average over its ``own``
    keys; or, where that member has itself a better hub, that one: so the many
    buckets of a large group share its centre.
    """
    company = members.groupBy("node").agg((F.sum("_n") / F.max("own")).alias("_company"))
    first = members.join(company, "node").groupBy("bucket").agg(F.max(F.struct("_company", "node")).alias("_first"))
    hubs = staged(members.join(first, "bucket").select("bucket", "node", "_first"), "bucket-hubs")
    centres = hubs.groupBy(F.col("node").alias("_node")).agg(F.max("_first")["node"].alias("hub"))
    return staged(hubs.join(centres, F.col("_first.node") == F.col("_node")).select("bucket", "node", "hub"), "bucket-centres")


def _split(stars: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their ``component``, of the buckets that still hold more than one."""
    marked = stars.join(labels, "node")
    parts = marked.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    return marked.join(parts.where("_low < _high").select("bucket"), "bucket")


def _beside_hubs(apart: DataFrame, sketches: DataFrame, words: int) -> DataFrame:
    """For each ``node, hub``: the node's set size, what it shares with the hub, and its other shingles."""
    texts = sketches.select("node", "_text")
    hubs = texts.select(F.col("node").alias("hub"), F.col("_text").alias("_hub_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _remembered_sets(words)
        for batch in batches:
            sizes, shared, outside = [], [], []
            columns = (batch.column(c) for c in ("node", "_text", "hub", "_hub_text"))
            for node, text, hub, hub_text in zip(*columns):
                own = shingles(node.as_py(), text)
                other = np.setdiff1d(own, shingles(hub.as_py(), hub_text), assume_unique=True)
                sizes.append(len(own)), shared.append(len(own) - len(other)), outside.append(other.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("node", "hub")),
                    pa.array(sizes, pa.int64()),
                    pa.array(shared, pa.int64()),
                    pa.array(outside, pa.list_(pa.int64())),
                ],
                names=["node", "hub", "size", "shared", "outside"],
            )

    schema = "node long, hub long, size long, shared long, outside array<bigint>"
    both = apart.join(texts, "node").join(hubs, "hub").select("node", "_text", "hub", "_hub_text")
    return staged(both.mapInArrow(tidy(run), schema), "beside-hubs")


def _across(rows: DataFrame, keys: list[str]) -> DataFrame:
    """All pairs of rows with equal ``keys`` that are in different components."""
    y = rows.select(*keys, F.col("node").alias("y"), F.col("component").alias("_c"))
    return rows.select(*keys, F.col("node").alias("x"), "component").join(y, keys).where("component < _c").select("x", "y")


def _small_pairs(beside: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs beside one hub that can be similar by shingles of the hub alone.

    Similar sets share at least ``percent / (100 + percent)`` of their sizes'
    sum, so what ``x`` shares with the hub bounds the size of such a ``y``.
    """
    own = beside.select("node", "hub", "size", "shared").join(labels, "node")
    low = F.ceil(F.col("size") * percent / 100).cast("long")
    high = F.floor(F.col("shared") * (100 + percent) / percent).cast("long") - F.col("size")
    hubs = labels.select(F.col("node").alias("hub"), F.col("component").alias("_main"))
    far = own.join(hubs, "hub").where((F.col("component") != F.col("_main")) & (low <= high))
    x = far.select("hub", F.col("node").alias("x"), F.col("component").alias("_c"), F.explode(F.sequence(low, high)).alias("size"))
    y = own.select("hub", F.col("node").alias("y"), "size", "component")
    return x.join(y, ["hub", "size"]).where("component != _c").select("x", "y")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Group the rows of ``docs`` whose shingle sets overlap by ``percent`` or more of their union.

    Returns the columns of ``docs`` without ``text``, and ``_text`` (the packed
    text), ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable
    over links) and ``first`` (true for one row of each group: the one with that
    id, and of repeated ids any one).  A row without words is a group of its own.
    Null ids count only where a group has no other.
    """
    sketches = _sketch(docs, words)
    sets = staged(
        sketches.where("_set is not null").groupBy("_set").agg(F.min("_row").alias("node"), F.min(_by_id()).alias("_least")),
        "shingle-sets",
    )
    bands = sketches.select(F.col("_row").alias("node"), "_bands").join(sets, "node", "left_semi")
    placed = bands.select(F.explode("_bands").alias("bucket"), "node", F.lit(BANDS).alias("own"))
    stars = _stars(_shared(placed))
    close = staged(
        sketches.select(F.col("_row").alias("node"), "_signature", "_text").join(stars, "node", "left_semi"), "near-duplicate-candidates"
    )
    nodes = close.select("node")

    def links(pairs: DataFrame) -> DataFrame:
        return _links(_pairs(pairs), close, words, percent, miss)

    found, beside = links(_to_hubs(stars)), []
    for _ in range(CENTRES):
        labels = staged(near_components(nodes, found), "near-components")
        beside.append(_beside_hubs(_split(stars, labels).select("node", "hub").distinct(), close, words))
        stars = _stars(staged(_rare_shingles(beside[-1], percent), "rare-shingles"))
        found = found.unionByName(links(_to_hubs(stars)))
    labels = staged(connected_components(nodes, found), "near-duplicate-components")
    last = _across(_split(stars, labels), ["bucket"])
    for near in beside:
        last = last.unionByName(_small_pairs(near, labels, percent))
    last = links(last)
    if not last.isEmpty():
        joined = labels.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(last)
        labels = staged(connected_components(nodes, joined), "near-duplicate-components")

    merged = sets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = merged.groupBy("component").agg(F.min("_least").alias("_first"))
    groups = merged.join(least, "component").select("_set", "_first")
    result = sketches.drop("_signature", "_bands").join(groups, "_set", "left").withColumn("_first", F.coalesce("_first", _by_id()))
    return result.select(
        *[c for c in docs.columns if c != "text"],
        "_text",
        F.col("_shingles").alias("n_shingles"),
        F.col("_first.id").alias("component_id"),
        (F.col("_row") == F.col("_first.row")).alias("first"),
    )


def _by_id():
    return F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, in the columns of ``docs``."""
    own, restored = set_aside(docs, "doc_id", "text")
    kept = near_duplicates(own, words, percent).where("first")
    schema = own.schema

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = pa.array([None if t is None else unpack(t).decode() for t in batch.column("_text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [texts if name == "text" else batch.column(name) for name in schema.names], names=schema.names
            )

    return restored(kept.mapInArrow(tidy(unpacked), schema))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85% or more."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, words=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
