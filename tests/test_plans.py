"""Plan checks: JVM-only operators, static window filters at the scan, partial top-1 before shuffles."""

from __future__ import annotations

from carestar import queries as Q
from carestar.plans.transactions import current_transactions
from carestar.sources.warehouse import load_warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm(spark, data_root):
    plan = physical(Q.encounter_charge_report(spark, str(data_root / "sf0.01")))
    for name in FORBIDDEN:
        assert name not in plan


def test_window_bounds_reach_the_visit_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = physical(Q.eligible_visits(spark, str(data_root / "sf0.01")))
    assert "GreaterThanOrEqual(appointment_date_key,20190101)" in plan
    assert "LessThanOrEqual(appointment_date_key,20190201)" in plan


def test_latest_version_reduces_copies_before_the_shuffle(spark, data_root):
    w = load_warehouse(spark, str(data_root / "sf0.01"))
    plan = physical(current_transactions(w.billing_transaction_fact).select("billing_transaction_key", "amount"))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan
    assert plan.rindex("Exchange hashpartitioning(billing_transaction_key") < plan.rindex("Partial")
    assert partial >= 0


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = physical(Q.procedure_code_totals(spark, str(data_root / "sf0.01")))
    assert "line_comment" not in plan
