"""Tables that keep the newest row of each key while later versions arrive.

Rows are spread over buckets by a hash of their key.  An upsert appends the rows
that arrived as new files of their buckets; nothing else is written, and buckets
without arrivals keep their files.  Where a bucket has ``GENERATIONS`` files of
about one size, they are merged.  So a bucket never has more than a few
generations of files, a row is rewritten only a few times however many upserts
follow, and what an upsert writes stays in proportion to what arrived.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.operators.relational import latest_per_key
from carestar.sources.sinks import _fs


GENERATIONS = 4  # of about one size, before they are merged


class Piece(NamedTuple):
    """Files of one bucket that stand for all its arrivals from version ``since`` to ``version``."""

    version: int
    since: int
    size: int
    folder: str


class KeyedTable:
    """The rows of ``schema`` with the greatest ``newest`` for each of ``keys``; null is a key too.

    Rows equal in both must be copies.  One writer at a time.  A version counts once
    its write has committed, so a stop leaves the table as it was, and applying
    the same rows twice changes nothing.  Merged files stay where they are, for
    readers that began earlier; nothing reads them afterwards.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], newest: str, buckets: int = 16
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.newest = newest
        self.buckets = buckets

    def _found(self, pattern: str) -> list:
        fs, path = _fs(self.spark, f"{self.path}/{pattern}")
        return list(fs.globStatus(path) or [])

    def _pieces(self) -> dict[int, list[Piece]]:
        """The files to read for each bucket, oldest first."""
        done = {status.getPath().getParent().getName() for status in self._found("v=*/_SUCCESS")}
        sizes: dict[str, int] = defaultdict(int)
        for status in self._found("v=*/since=*/bucket=*/*.parquet"):
            sizes[status.getPath().getParent().toString()] += status.getLen()
        stored = defaultdict(list)
        for folder, size in sizes.items():
            version, since, bucket = folder.split("/")[-3:]
            if version in done:
                stored[int(bucket[7:])].append(Piece(int(version[2:]), int(since[6:]), size, folder))
        live = {}
        for bucket, pieces in stored.items():
            kept: list[Piece] = []
            for piece in sorted(pieces, reverse=True):
                if not kept or piece.version < kept[-1].since:
                    kept.append(piece)
            live[bucket] = kept[::-1]
        return live

    def _rows(self, pieces: Iterable[Piece]) -> DataFrame:
        folders = [piece.folder for piece in pieces]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, F.desc(self.newest))

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.hash(*self.keys), F.lit(self.buckets)))

    def _next_version(self) -> int:
        return 1 + max((int(status.getPath().getName()[2:]) for status in self._found("v=*")), default=0)

    def _write(self, rows: DataFrame, version: int) -> None:
        if self.buckets > 1:
            rows = rows.hint("rebalance", "bucket")  # few files per bucket, and large buckets in several tasks
        rows.write.partitionBy("since", "bucket").parquet(f"{self.path}/v={version:06d}")

    def _merge(self) -> None:
        """Merge a bucket's latest files with those before them that are no larger, once they are many."""
        starts, merged = [], []
        for bucket, pieces in self._pieces().items():
            *earlier, last = pieces
            size, group = last.size, [last]
            while earlier and earlier[-1].size <= size:
                group.append(earlier.pop())
                size += group[-1].size
            if len(group) >= GENERATIONS:
                starts.append((bucket, group[-1].since))
                merged += group
        if starts:
            since = self.spark.createDataFrame(starts, "bucket int, since long")
            rows = self._bucketed(self._newest(self._rows(merged)))
            self._write(rows.join(F.broadcast(since), "bucket"), self._next_version())

    def versions(self) -> DataFrame:
        """All stored rows, with some that later ones replace: for plans that first narrow down the keys."""
        return self._rows(piece for pieces in self._pieces().values() for piece in pieces)

    def current(self) -> DataFrame:
        """The newest row of each key.  Only buckets with several generations of files are ranked."""
        alone, several = [], []
        for pieces in self._pieces().values():
            (several if len(pieces) > 1 else alone).extend(pieces)
        return self._rows(alone).unionByName(self._newest(self._rows(several)))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Add ``rows``, of which the newest of each key counts, and return the table as it is then."""
        arrived = self._newest(rows.select(*self.schema.names))
        version = self._next_version()
        self._write(self._bucketed(arrived).withColumn("since", F.lit(version)), version)
        self._merge()
        return self.current()
