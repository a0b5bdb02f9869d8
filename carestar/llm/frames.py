"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.sources.sinks import new_run_folder

#: One character of a word split at white space.
NON_SPACE = r"[^\x20\x09-\x0D]"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later plans start from the written table: nothing is computed twice, and a
    lost executor costs only the tasks that it was running.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``, giving freed memory back to the system when a task ends.

    Python workers outlive their tasks, and what they keep would add up over the steps of a long job.
    """

    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
            if trim:
                trim(0)

    return task


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but ``used`` renamed, and a function that gives such rows the columns of ``docs`` again.

    So columns of a caller never meet those that an operator adds.
    """
    names = {name: f"_own_{n}" for n, name in enumerate(docs.columns) if name not in used}

    def restored(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(names.get(name, name)).alias(name) for name in docs.columns])

    return docs.withColumnsRenamed(names), restored


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def hash_sample(rows: DataFrame, key: str, wanted: int) -> DataFrame:
    """About ``wanted`` of ``rows``, or all if there are no more: those whose hashed ``key`` is below a threshold.

    Nothing is sorted or gathered, and the choice does not depend on how rows are
    partitioned.  ``key`` should be unique; null keys are chosen together.
    """
    found = rows.count()
    if found <= wanted:
        return rows
    return rows.where(F.xxhash64(key) < F.lit(int(wanted / found * 2**64) - 2**63))


def word_count(text: Column) -> Column:
    """Number of words between white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(NON_SPACE + "++")), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """A stable split of documents: CRC-32 of the id's text modulo ``divisor``; null ids give 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor, F.lit(0)).cast("int")
