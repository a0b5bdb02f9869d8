"""Laws the report and its inputs keep, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar import queries as Q
from carestar.operators.relational import first_rows
from carestar.plans.charges import GRAIN


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return str(data_root / request.param)


def test_summary_is_unique_per_grain_and_sums_match_detail(spark, base):
    summary = Q.charge_summary(spark, base)
    assert summary.count() == summary.select(*GRAIN).distinct().count()
    detail = Q.charge_detail(spark, base)
    for system, prefix in (("Professional", "PB"), ("Hospital", "HB")):
        want = detail.where(F.col("BillingSystemType") == system).agg(F.sum("ChargeAmount")).first()[0]
        got = summary.agg(F.sum(f"{prefix}ChargeAmount")).first()[0]
        assert want == got


def test_populations_are_disjoint(spark, base):
    visits = Q.eligible_visits(spark, base).select("encounter_key")
    others = Q.non_visit_encounters(spark, base).select("encounter_key")
    assert visits.join(others, "encounter_key").isEmpty()


def test_report_laws(spark, base):
    report = Q.encounter_charge_report(spark, base)
    charges = report.where(F.col("RecordType") == "Charges")
    for col in ("WH_EncounterCount", "WH_Closeable_Encounters", "WH_OpenEncounters", "AppointmentCount"):
        assert charges.where(F.col(col) != 0).isEmpty()
    total = F.coalesce("PBChargeAmount", F.lit(0)) + F.coalesce("HBChargeAmount", F.lit(0))
    assert charges.where(F.col("TotalChargeAmount") != total).isEmpty()


def test_results_do_not_depend_on_partition_count(spark, base):
    before = Q.charge_summary(spark, base).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = Q.charge_summary(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)


def test_first_rows_of_many_partitions(spark):
    values = [n * 7919 % 1009 for n in range(5000)]  # every value several times
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(40)
    for n in (1, 30, 6000):
        assert sorted(r.v for r in first_rows(rows, [F.asc("v")], n).collect()) == sorted(values)[:n]
    assert first_rows(rows.limit(0), [F.asc("v")], 5).isEmpty()
