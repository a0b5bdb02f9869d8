"""Restartable jobs, the transaction store and the streaming totals."""

from __future__ import annotations

import datetime
import shutil
from decimal import Decimal

import oracle
import pyarrow.parquet as pq
from builders import base_tables, build
from pyspark.sql import functions as F

from carestar import queries as Q
from carestar.operators.components import connected_components
from carestar.params import ReportParams
from carestar.plans import jobs
from carestar.plans import report as rep
from carestar.plans.transactions import CurrentTransactionStore, current_charges, current_transactions
from carestar.sources.keyed import KeyedTable
from carestar.sources.schemas import REPORT_COLUMNS, schema_of, table_schema
from carestar.sources.sinks import new_run_folder
from carestar.sources.warehouse import load_warehouse
from carestar.streaming.charge_stream import ChargePostingStream, running_totals


def same_bag(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_incremental_detail_survives_stops_and_reruns(spark, data_root):
    base = str(data_root / "sf0.01")
    w = load_warehouse(spark, base)
    run = new_run_folder(spark, "test-incremental")
    out, work = f"{run}/detail", f"{run}/work"
    jobs.incremental_charge_detail(w, out, work, stop_after=5)
    partial = spark.read.parquet(out).select("ServiceDateKey").distinct().count()
    assert partial == 5
    jobs.incremental_charge_detail(w, out, work, stop_after=7)
    result = jobs.incremental_charge_detail(w, out, work)
    first_day = min(r[0] for r in result.select("ServiceDateKey").distinct().collect())
    result = jobs.incremental_charge_detail(w, out, work, rerun=(first_day,))
    expected = Q.charge_detail(spark, base)
    got = result.select(*[F.col(f.name).cast(f.dataType) for f in expected.schema.fields])
    assert got.count() == expected.count()
    assert same_bag(got, expected)


def test_backfill_months_equal_single_runs(spark, data_root):
    base = str(data_root / "sf0.01")
    w = load_warehouse(spark, base)
    run = new_run_folder(spark, "test-backfill")
    written = jobs.backfill_report(w, f"{run}/report", f"{run}/work", "2019-01", "2019-03", months_per_job=2)
    for month, start, end in [("2019-01", "20190101", "20190201"), ("2019-03", "20190301", "20190401")]:
        single = rep.encounter_charge_report(w, ReportParams(start=start, end=end))
        part = written.where(F.col("ReportMonth").cast("string") == month).drop("ReportMonth")
        assert same_bag(part.select(*single.columns), single)
    before = written.count()
    again = jobs.backfill_report(w, f"{run}/report", f"{run}/work", "2019-01", "2019-03", rerun=("2019-02",))
    assert again.count() == before


def test_store_upsert_is_idempotent(spark, data_root):
    base = str(data_root / "odd")
    raw = load_warehouse(spark, base).billing_transaction_fact
    store = CurrentTransactionStore(spark, new_run_folder(spark, "test-store"), table_schema("billing_transaction_fact"))
    half = raw.where(F.col("extracted_at") < F.lit("2019-03-01").cast("timestamp_ntz"))
    store.upsert(half)
    once = store.upsert(raw)
    twice = store.upsert(raw)
    assert same_bag(once, twice)
    assert same_bag(once, current_transactions(raw))
    assert once.count() == raw.select("billing_transaction_key").distinct().count()


def test_upserts_write_only_what_arrived(spark):
    table = KeyedTable(spark, new_run_folder(spark, "test-keyed"), schema_of("id bigint, at int, note string"), ["id"], "at")

    def rows(ids, at, note):
        return spark.createDataFrame([(n, at, note) for n in ids], table.schema)

    before = set(table.upsert(rows([None, *range(2000)], 1, "first")).inputFiles())
    after = table.upsert(rows([7], 2, "second").unionByName(rows([7, 8], 0, "late")))
    assert before < set(after.inputFiles()) and len(set(after.inputFiles()) - before) <= 2
    assert {tuple(r) for r in after.where("at <> 1 or id is null or id in (7, 8)").collect()} == {
        (None, 1, "first"),
        (7, 2, "second"),
        (8, 1, "first"),
    }
    for at in range(3, 12):
        after = table.upsert(rows(range(at, at + 3), at, "again"))
    assert after.count() == 2001 and after.where("id = 13").first()["at"] == 11
    assert max(len(pieces) for pieces in table._pieces().values()) < 5
    assert same_bag(table.upsert(rows([], 0, "")), after)


def test_a_replayed_batch_counts_once_and_moved_lines_leave_their_group(spark):
    job = ChargePostingStream(spark, "unused", new_run_folder(spark, "test-replay"))
    at = datetime.datetime(2019, 1, 1)

    def batch(*lines):
        # Made-up transaction lines: key, day of the extract, type, encounter, system, amount.
        made = [
            {"billing_transaction_key": k, "extracted_at": at + datetime.timedelta(d), "transaction_type": t, "encounter_key": e,
             "billing_system_type": s, "amount": Decimal(a), "posted_at": at}
            for k, d, t, e, s, a in lines
        ]
        return spark.createDataFrame([tuple(line[name] for name in job.lines.schema.names) for line in made], job.lines.schema)

    def totals():
        return {(r.encounter_key, r.billing_system_type): (int(r.NetAmount), r.Lines) for r in job.result().collect()}

    job._batch(batch((1, 0, "Charge", 10, None, 5), (2, 0, "Charge", 11, "Hospital", 7), (3, 0, "Charge", 12, "Hospital", 1)), 0)
    assert totals() == {(10, None): (5, 1), (11, "Hospital"): (7, 1), (12, "Hospital"): (1, 1)}
    moved = batch((2, 1, "Charge", 10, None, 8), (3, 1, "Payment", 12, "Hospital", 1), (4, 1, "Charge", 13, "Hospital", 2))
    for _ in range(2):  # the second time as after a stop before the batch was recorded
        job._batch(moved, 1)
        assert totals() == {(10, None): (13, 2), (13, "Hospital"): (2, 1)}


def test_stream_equals_batch_over_current_charges(spark, data_root):
    base = str(data_root / "odd")
    raw = load_warehouse(spark, base).billing_transaction_fact
    run = new_run_folder(spark, "test-stream")
    # Arrival files for the test: the table cut by extract time, written oldest first.
    cuts = ["2018-10-01", "2019-01-01", "2019-04-01", "2019-07-01"]
    ts = F.col("extracted_at")
    lo = None
    for cut in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts >= F.lit(lo).cast("timestamp_ntz"))
        if cut is not None:
            cond = cond & (ts < F.lit(cut).cast("timestamp_ntz"))
        raw.where(cond).coalesce(1).write.mode("append").parquet(f"{run}/arrivals")
        lo = cut
    stream = ChargePostingStream(spark, f"{run}/arrivals", f"{run}/job")
    result = stream.run()
    expected = running_totals(current_charges(raw))
    assert same_bag(result, expected)
    # A second start finds nothing new and leaves the result as it was.
    assert same_bag(ChargePostingStream(spark, f"{run}/arrivals", f"{run}/job").run(), expected)


def test_load_validation_counts(spark, data_root):
    base = str(data_root / "odd")
    counts = {r.TableName: r for r in Q.source_load_validation(spark, base).collect()}
    con = oracle.duck(base)
    for name, row in counts.items():
        key = table_schema(name).fields[0].name
        total, nulls = con.execute(f"SELECT count(*), count(*) FILTER (WHERE {key} IS NULL) FROM {name}").fetchone()
        repeated = con.execute(
            f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
        ).fetchone()[0]
        assert (row.RowsRead, row.RowsNullKey, row.RowsRepeatedKey, row.RowsLoaded) == (total, nulls, repeated, total - nulls)


def test_a_second_report_sees_a_changed_source(spark, data_root, tmp_path):
    def billed(folder):
        charges = rep.report_branch(load_warehouse(spark, str(folder)), "visit_charges", ReportParams(start="20190101", end="20190201", service_area="10"))
        return charges.count()

    shutil.copytree(data_root / "sf0.001", tmp_path / "tables", copy_function=shutil.copyfile)
    assert billed(tmp_path / "tables") > 0
    path = tmp_path / "tables/billing_transaction_fact.parquet"
    table = pq.read_table(path)
    pq.write_table(table.slice(0, 0), path)
    assert billed(tmp_path / "tables") == 0


def test_components_keep_large_keys(spark):
    key = 2**53 + 1
    nodes, edges = spark.createDataFrame([(key,), (key + 2,)], "node long"), spark.createDataFrame([(key, key + 2)], "src long, dst long")
    assert {tuple(r) for r in connected_components(nodes, edges).collect()} == {(key, key), (key + 2, key)}


def test_later_extracts_replace_stored_versions(spark, data_root):
    found = Q.transaction_latest_version(spark, str(data_root / "sf0.001"))
    assert any("v=000001" not in path for path in found.inputFiles())
    assert same_bag(found, current_transactions(load_warehouse(spark, str(data_root / "sf0.001")).billing_transaction_fact))


def test_jobs_over_empty_facts_give_no_rows(spark):
    w = build(spark, base_tables() | {"encounter_fact": [], "visit_fact": []})
    run = new_run_folder(spark, "empty-facts")
    report = jobs.backfill_report(w, f"{run}/report", f"{run}/work", "2019-01", "2019-01")
    assert set(report.columns) == {"ReportMonth", *REPORT_COLUMNS} and report.isEmpty()
    detail = jobs.incremental_charge_detail(w, f"{run}/detail", f"{run}/days")
    assert "ChargeAmount" in detail.columns and detail.isEmpty()
