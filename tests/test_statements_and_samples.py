"""Account statements, audit samples, forecasts and the report by provider; amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

import oracle
from builders import base_tables, build, charge
from pyspark.sql import functions as F
from carestar.plans.charge_analytics import charge_audit_sample
from carestar.plans.visit_analytics import department_visit_forecast
from carestar.sources.warehouse import load_warehouse


def _posted(key: int, day: str, amount: str, account: int = 11, **over) -> dict:
    at = dt.datetime.fromisoformat(day)
    return charge("Professional", account, "X", amount, 1, billing_transaction_key=key, posted_at=at, **over)


def test_audit_samples_repeat_and_project_to_all_lines(spark, data_root):
    raw = load_warehouse(spark, str(data_root / "sf0.1")).billing_transaction_fact
    drawn = charge_audit_sample(raw).toPandas()
    assert drawn.billing_transaction_key.is_unique
    per = drawn.groupby("billing_provider_durable_key", dropna=False).agg(n=("Weight", "size"), all=("ProviderLines", "first"), sum=("Weight", "sum"))
    assert (per.n == per["all"].clip(upper=30)).all() and (abs(per["sum"] - per["all"]) < 1e-6).all()
    again = charge_audit_sample(raw.unionByName(raw.limit(500)).repartition(5)).toPandas()
    assert set(again.billing_transaction_key) == set(drawn.billing_transaction_key)
    assert set(charge_audit_sample(raw, seed=1).toPandas().billing_transaction_key) != set(drawn.billing_transaction_key)


def test_forecasts_use_the_week_and_nothing_of_the_month_itself(spark, data_root):
    w = load_warehouse(spark, str(data_root / "sf0.1"))
    found = department_visit_forecast(w.visit_fact, w.appointment_profile_dim, w.date_dim).toPandas()
    assert (found.groupby("DepartmentKey").size() == 30).all() and (found.ExpectedVisits >= 0).all()
    before = w.visit_fact.where(F.col("appointment_date_key") < 20190601)
    blind = department_visit_forecast(before, w.appointment_profile_dim, w.date_dim).toPandas()
    keys = ["DepartmentKey", "VisitDate"]
    both = found.merge(blind, on=keys)
    assert len(both) == len(found) and (both.ExpectedVisits_x == both.ExpectedVisits_y).all() and (both.ActualVisits_y == 0).all()
    flat = found.groupby("DepartmentKey").ExpectedVisits.transform("mean")
    error, flat_error = ((found.ActualVisits - guess) ** 2 for guess in (found.ExpectedVisits, flat))
    assert found.ActualVisits.sum() >= 1000 and error.sum() < 0.9 * flat_error.sum()
