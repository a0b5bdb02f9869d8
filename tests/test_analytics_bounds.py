"""Queries without one fixed answer, checked against brute force or their stated bounds."""

from __future__ import annotations

from collections import defaultdict

import oracle
import pytest

from carestar import queries as Q


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.01")


CURRENT_CHARGES = """
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY billing_transaction_key
             ORDER BY extracted_at DESC) rn FROM billing_transaction_fact) WHERE rn = 1)
"""


def test_components_match_union_find(spark, base):
    con = oracle.duck(base)
    links = con.execute(CURRENT_CHARGES + "SELECT billing_account_key, encounter_key FROM cur").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, e in links:
        if a is not None and a > 0:
            find(("a", a))
        if e is not None and e > 0:
            find(("e", e))
        if a is not None and e is not None and a > 0 and e > 0:
            ra, re_ = find(("a", a)), find(("e", e))
            if ra != re_:
                parent[ra] = re_
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        accounts = [k for kind, k in nodes if kind == "a"]
        encounters = [k for kind, k in nodes if kind == "e"]
        for a in accounts:
            expected[a] = (min(accounts), len(accounts), len(encounters))
    got = {r.billing_account_key: (r.ComponentId, r.Accounts, r.Encounters) for r in Q.account_encounter_components(spark, base).collect()}
    assert got == expected


def test_lag_percentiles_within_rank_bounds(spark, base):
    con = oracle.duck(base)
    lags = defaultdict(list)
    for dept, lag in con.execute(CURRENT_CHARGES + """
        SELECT c.service_department_key, date_diff('day', d.date_value, CAST(c.posted_at AS DATE))
        FROM cur c JOIN date_dim d ON d.date_key = c.service_date_key
        WHERE c.transaction_type = 'Charge' AND d.date_value IS NOT NULL""").fetchall():
        lags[dept].append(lag)
    for r in Q.charge_lag_percentiles(spark, base).collect():
        values = lags[r.ServiceDepartmentKey]
        n = len(values)
        assert r.Lines == n
        for q, v in ((0.5, r.P50LagDays), (0.9, r.P90LagDays)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n + 1 and at_most >= q * n - 0.01 * n - 1


def test_heavy_hitters_cover_one_percent(spark, base):
    con = oracle.duck(base)
    rows = con.execute(CURRENT_CHARGES + "SELECT billing_procedure_code, count(*) FROM cur WHERE transaction_type = 'Charge' GROUP BY ALL").fetchall()
    n = sum(c for _, c in rows)
    exact = {code: c for code, c in rows if code is not None}
    got = {r.BillingProcedureCode: r for r in Q.heavy_hitter_procedure_codes(spark, base).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
    for code, r in got.items():
        assert exact[code] >= 0.005 * n
        assert abs(r.Lines - exact[code]) <= 0.001 * n
        assert abs(r.Share - r.Lines / n) < 1e-9


def test_distinct_patients_within_five_percent(spark, base):
    con = oracle.duck(base)
    exact = {
        (d, ym): (n, p)
        for d, ym, n, p in con.execute("""
        SELECT e.department_key, d.year_month, count(*), count(DISTINCT e.patient_durable_key)
        FROM encounter_fact e JOIN date_dim d ON d.date_key = e.date_key
        WHERE e.encounter_key > 0 AND e.count = 1 AND e.patient_durable_key > 0 AND d.date_value IS NOT NULL
        GROUP BY ALL""").fetchall()
    }
    got = Q.distinct_patients_by_department_month(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n, p = exact[(r.DepartmentKey, r.YearMonth)]
        assert r.Encounters == n
        assert r.Patients > 0 and abs(r.Patients - p) <= round(0.05 * p)


def test_outliers_against_brute_force(spark, base):
    con = oracle.duck(base)
    groups = defaultdict(list)
    lines = con.execute(CURRENT_CHARGES + """
        SELECT billing_transaction_key, billing_procedure_code, billing_system_type,
               CAST(amount AS DOUBLE) / billing_procedure_quantity
        FROM cur WHERE transaction_type = 'Charge' AND billing_procedure_code IS NOT NULL
          AND amount > 0 AND billing_procedure_quantity > 0""").fetchall()
    for key, code, system, unit in lines:
        groups[(code, system)].append((key, unit))
    expected = set()
    for members in groups.values():
        if len(members) < 20:
            continue
        units = sorted(u for _, u in members)
        median = units[(len(units) + 1) // 2 - 1]
        expected |= {k for k, u in members if u >= 10 * median}
    got = {r.billing_transaction_key for r in Q.charge_amount_outliers(spark, base).collect()}
    assert got == expected


def test_all_areas_contains_single_area_run(spark, base):
    from pyspark.sql import functions as F

    every = Q.encounter_charge_report_all_areas(spark, base)
    ten = every.where(F.col("ServiceAreaEpicId") == "10").drop("ServiceAreaEpicId")
    single = Q.encounter_charge_report(spark, base)
    assert ten.exceptAll(single).isEmpty() and single.exceptAll(ten).isEmpty()


def test_row_cap_keeps_first_rows_in_total_order(spark, data_root):
    from carestar.params import ReportParams
    from carestar.plans import report as rep
    from carestar.sources.warehouse import load_warehouse

    w = load_warehouse(spark, str(data_root / "sf0.01"))
    capped = rep.report_branch(w, "visit_charges", ReportParams(row_cap=50))
    full = rep.report_branch(w, "visit_charges", ReportParams())
    expected = full.orderBy(*rep.total_order()).limit(50)
    assert capped.count() == 50
    assert capped.exceptAll(expected).isEmpty()


def test_no_show_model_ranks_held_out_visits(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = Q.no_show_risk_model(spark, str(data_root / "sf0.1")).cache()
    assert scored.count() >= 2000
    assert scored.where("NoShowProbability < 0 OR NoShowProbability > 1").isEmpty()
    assert scored.where("encounter_key IS NULL").isEmpty()
    auc = BinaryClassificationEvaluator(rawPredictionCol="NoShowProbability", labelCol="Label").evaluate(scored)
    assert auc >= 0.60
