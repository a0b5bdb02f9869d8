"""Restartable write jobs: monthly report backfill and day-by-day charge detail.

Both run one unit of work (a month, a service day) per Spark job, write it
as its own partition by dynamic overwrite, and record it in a ledger only
after the write committed.  A restart reads the ledger and skips finished
units; a unit interrupted mid-write is simply redone and replaces its
partition, so nothing is lost or written twice.  The current charge lines of
known encounters are staged once per run (a written table in the shared folder),
so each unit reads them instead of re-deduplicating the transaction table and
looking up all encounters again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.params import ReportParams
from carestar.plans.charges import DETAIL_SOURCE, of_known_encounters, scoped_charge_detail
from carestar.plans.dimensions import resolve_window
from carestar.plans.report import encounter_charge_report_by_month, month_labels
from carestar.plans.scope import TAGS, single_scope
from carestar.plans.transactions import current_charges, current_charges_between
from carestar.sources.schemas import REPORT_DDL, schema_of
from carestar.sources.sinks import Ledger, committed, path_exists, write_partitions
from carestar.sources.warehouse import Warehouse


def stage_charge_lines(w: Warehouse, path: str, lo: int | None = None, hi: int | None = None, refresh: bool = False) -> DataFrame:
    """Write the current charge lines of known encounters, partitioned by service date key; a resumed run reuses them unless ``refresh``.

    Optionally only service dates in [lo, hi].  Partitioning by service date
    lets each unit's window filter prune the staged table to its own days.
    """
    spark = w.spark
    if refresh or not committed(spark, path):
        if lo is not None and hi is not None:
            lines = current_charges_between(w.billing_transaction_fact, lo, hi)
        else:
            lines = current_charges(w.billing_transaction_fact)
        lines = of_known_encounters(lines, w.encounter_fact).select(*DETAIL_SOURCE)
        lines.write.mode("overwrite").partitionBy("service_date_key").parquet(path)
    schema = w.billing_transaction_fact.select(*DETAIL_SOURCE).schema
    return spark.read.schema(schema).parquet(path).select(*DETAIL_SOURCE)


def backfill_report(
    w: Warehouse,
    out_path: str,
    work_path: str,
    first_month: str = "2018-07",
    last_month: str = "2019-06",
    service_area: str = "10",
    rerun: tuple[str, ...] = (),
    months_per_job: int = 4,
) -> DataFrame:
    """Write the report month by month into ``out_path`` partitioned by ``ReportMonth``.

    Months already in the ledger are skipped unless named in ``rerun``, which
    replaces just those months' partitions.  Up to ``months_per_job`` months
    run as one tagged pass over the facts; each month is still its own
    partition and its own ledger entry.  Returns the written table.
    """
    spark = w.spark
    ledger = Ledger(spark, f"{work_path}/ledger")
    lines = stage_charge_lines(w, f"{work_path}/charge_lines", refresh=bool(rerun))
    done = ledger.finished() - set(rerun)
    todo = [m for m in month_labels(first_month, last_month) if m not in done]
    for i in range(0, len(todo), months_per_job):
        batch = todo[i : i + months_per_job]
        rows = encounter_charge_report_by_month(w, service_area=service_area, months=batch, charge_lines=lines)
        write_partitions(rows, out_path, "ReportMonth", tuple(m for m in batch if m in rerun))
        for month in batch:
            ledger.mark(month)
    return _written(spark, out_path, schema_of(f"{REPORT_DDL}, ReportMonth string"))


def _written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; no rows where nothing has been written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def incremental_charge_detail(
    w: Warehouse,
    out_path: str,
    work_path: str,
    params: ReportParams = ReportParams(),
    rerun: tuple[int, ...] = (),
    stop_after: int | None = None,
) -> DataFrame:
    """Build the window's charge detail one service day at a time, partitioned by ``ServiceDateKey``.

    Days are the distinct service date keys of the staged lines in the window.
    ``stop_after`` ends the run after that many days (as an interruption
    would); calling again resumes at the first unfinished day.
    """
    spark = w.spark
    lo, hi = resolve_window(w.date_dim, params.start, params.end)
    ledger = Ledger(spark, f"{work_path}/ledger")
    lines = stage_charge_lines(w, f"{work_path}/charge_lines", lo, hi, refresh=bool(rerun))
    days = {r[0] for r in lines.select("service_date_key").distinct().collect()} if lo is not None and hi is not None else set()
    done = ledger.finished() - {str(d) for d in rerun}
    ran = 0
    for day in sorted(days | set(rerun)):
        if str(day) in done:
            continue
        if stop_after is not None and ran >= stop_after:
            break
        detail = scoped_charge_detail(lines, None, w.department_dim, single_scope(day, day, params.service_area))
        write_partitions(detail.drop(*TAGS), out_path, "ServiceDateKey", (day,) if day in rerun else ())
        ledger.mark(str(day))
        ran += 1
    everything = scoped_charge_detail(lines, None, w.department_dim, single_scope(lo, hi, params.service_area))
    schema = everything.drop(*TAGS).schema
    return _written(spark, out_path, schema).select(schema.names)
