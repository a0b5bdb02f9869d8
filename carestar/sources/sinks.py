"""Writing results: shared work folders, partition-per-unit tables and progress ledgers.

Jobs that must survive lost executors and restarts write to the shared
folder the cluster names in ``spark.checkpoint.dir`` (never a machine-local
temporary folder), replace a unit of work by dynamic partition overwrite,
and record finished units in a ledger only after the unit's write committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class NoSharedFolder(RuntimeError):
    """The session names no ``spark.checkpoint.dir`` to keep work in."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors share")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"


#: Where the current run keeps its intermediate tables, if it removes them at its end.
_work: ContextVar[str | None] = ContextVar("work", default=None)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for plans that read it several times.

    Every call writes anew, so later changes of the source are seen.  Inside
    :func:`removed_after` the folder lasts as long as that run.  A session
    without a shared folder gets ``df`` itself, which each reader computes again.
    """
    try:
        path = f"{_work.get()}/{job}-{uuid.uuid4().hex[:12]}" if _work.get() else new_run_folder(df.sparkSession, job)
    except NoSharedFolder:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def removed_after(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh work folder for the intermediate tables of one run, removed at the end of the block."""
    path = new_run_folder(spark, f"{job}-work")
    outer = _work.set(path)
    try:
        yield path
    finally:
        _work.reset(outer)
        fs, made = _fs(spark, path)
        fs.delete(made, True)


def finished(spark: SparkSession, job: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` describes, written to a fresh shared folder; its intermediate tables are gone by then."""
    path = new_run_folder(spark, job)
    with removed_after(spark, job):
        result = build()
        result.write.parquet(path)
        schema = result.schema
    return spark.read.schema(schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_partitions(df: DataFrame, path: str, partition_col: str, replace: tuple = ()) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Partitions named in ``replace`` are also replaced when ``df`` has no rows for them.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    for unit in replace:
        if df.where(F.col(partition_col) == unit).isEmpty():
            df.limit(0).drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={unit}")


class Ledger:
    """Finished units of a job, one small Parquet file appended per finished unit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def finished(self) -> set[str]:
        if not path_exists(self.spark, self.path):
            return set()
        rows = self.spark.read.parquet(self.path).select("unit").distinct().collect()
        return {r["unit"] for r in rows}

    def mark(self, unit: str) -> None:
        row = self.spark.range(1).select(F.lit(unit).alias("unit"), F.current_timestamp().alias("finished_at"))
        row.coalesce(1).write.mode("append").parquet(self.path)
