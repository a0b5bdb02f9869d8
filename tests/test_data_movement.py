"""What plans move between tasks: narrow rows, and each input once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import T0, base_tables, build, charge
from pyspark.sql import functions as F

from carestar.plans import jobs
from carestar.plans.charge_analytics import location_charge_rollup
from carestar.plans.transactions import CurrentTransactionStore, current_charges_between
from carestar.sources.schemas import table_schema
from carestar.sources.sinks import new_run_folder
from carestar.streaming.charge_stream import ChargePostingStream, changed_totals


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def warehouse(spark, *lines):
    return build(spark, base_tables() | {"billing_transaction_fact": list(lines)})


def test_a_window_ranks_versions_without_joining_them(spark):
    later = T0 + dt.timedelta(days=1)
    stays = charge("Hospital", 21, "A", "5", 1)
    leaves = charge("Hospital", 21, "B", "7", 1)
    enters = charge("Hospital", 21, "C", "9", 1, service_date_key=20181201)
    w = warehouse(
        spark, stays, leaves, enters, leaves | {"service_date_key": 20190301, "extracted_at": later},
        enters | {"service_date_key": 20190131, "extracted_at": later},
    )
    found = current_charges_between(w.billing_transaction_fact, 20190101, 20190201)
    assert "Join" not in plan(found) and found.columns == w.billing_transaction_fact.columns
    assert {(r.billing_procedure_code, r.service_date_key) for r in found.collect()} == {("A", 20190115), ("C", 20190131)}
    assert current_charges_between(w.billing_transaction_fact, None, None).isEmpty()


def test_an_extract_is_written_once_until_there_are_many(spark):
    store = CurrentTransactionStore(spark, new_run_folder(spark, "test-moves"), table_schema("billing_transaction_fact"))
    line = charge("Hospital", 21, "A", "5", 1)
    for day in range(2):
        rows = warehouse(spark, line | {"extracted_at": T0 + dt.timedelta(days=day), "amount": Decimal(day)})
        found = store.upsert(rows.billing_transaction_fact)
    assert [r.amount for r in found.collect()] == [1]
    assert len(store._found("v=*")) == 2


def test_running_totals_need_no_join(spark):
    job = ChargePostingStream(spark, "unused", new_run_folder(spark, "test-totals"))
    old, other = charge("Hospital", 21, "A", "5", 1), charge("Professional", 11, "A", "3", 1)
    moved = old | {"encounter_key": 2, "extracted_at": T0 + dt.timedelta(days=1)}
    stored, arrived = (warehouse(spark, *x).billing_transaction_fact.select(*job.lines.schema.names) for x in ([old, other], [moved]))
    found = changed_totals(stored, arrived)
    assert "Join" not in plan(found)
    assert {(r.encounter_key, r.NetAmount, r.Lines) for r in found.collect()} == {(1, None, 0), (2, 5, 1)}


def test_a_location_counts_departments_and_encounters_apart(spark):
    w = warehouse(
        spark, charge("Hospital", 21, "A", "5", 1), charge("Hospital", 21, "B", "7", 1, encounter_key=2),
        charge(None, 21, "B", "1", 1, encounter_key=-1, service_department_key=-1),
    )
    found = location_charge_rollup(w.billing_transaction_fact, w.department_dim)
    assert "Expand" not in plan(found)
    assert {tuple(r) for r in found.collect()} == {("L1", "Hospital", "Campus", 12, 1, 2), (None, None, "*Unspecified", 1, 1, 0)}


def test_days_and_months_share_lines_with_a_known_encounter(spark):
    w = warehouse(spark, charge("Hospital", 21, "A", "5", 1), charge("Hospital", 21, "A", "7", 1, encounter_key=99))
    lines = jobs.stage_charge_lines(w, new_run_folder(spark, "test-lines"))
    assert [r.encounter_key for r in lines.select("encounter_key").collect()] == [1]
    assert "line_comment" not in lines.columns
    run = new_run_folder(spark, "test-days")
    assert jobs.incremental_charge_detail(w, run, f"{run}-work").agg(F.sum("ChargeAmount")).first()[0] == 5
