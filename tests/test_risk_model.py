from builders import base_tables, build
from pyspark.sql import functions as F

from carestar.plans.risk_model import CUTOFF_DATE_KEY, no_show_scores, visit_features
from carestar.sources.warehouse import load_warehouse


def test_a_training_visit_never_sees_its_own_outcome(spark, data_root):
    w = load_warehouse(spark, str(data_root / "sf0.001"))
    status = {r[1]: r[0] for r in w.appointment_profile_dim.select("appointment_profile_key", "appointment_status").collect()}
    missed = w.visit_fact.where(
        (F.col("appointment_profile_key") == status["No Show"]) & F.col("appointment_date_key").between(20181001, CUTOFF_DATE_KEY - 1)
    )
    key = missed.agg(F.min("encounter_key")).first()[0]
    kept = F.when(F.col("encounter_key") == key, status["Completed"]).otherwise(F.col("appointment_profile_key"))

    def own(visits):
        rows, names = visit_features(visits, w.appointment_profile_dim, w.date_dim)
        row = rows.where(F.col("encounter_key") == key).select("Label", *names).first()
        return row[0], row[1:]

    (before, features), (after, unchanged) = own(w.visit_fact), own(w.visit_fact.withColumn("appointment_profile_key", kept))
    assert (before, after) == (1, 0)
    assert features == unchanged


def test_nothing_to_score_or_to_learn_from(spark):
    tables = base_tables()
    w = build(spark, tables)
    nothing = no_show_scores(w.visit_fact.limit(0), w.appointment_profile_dim, w.date_dim)
    assert nothing.columns == ["encounter_key", "Label", "NoShowProbability"] and nothing.isEmpty()
    first = no_show_scores(w.visit_fact, w.appointment_profile_dim, w.date_dim, cutoff=20190101)
    assert [r["NoShowProbability"] for r in first.collect()] == [0.5]
