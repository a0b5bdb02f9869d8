"""No-show risk: learn from past visit outcomes, score later appointments.

Labels: a profile status of exactly 'No Show' is 1, 'Completed' or 'Arrived'
is 0; other visits are not labelled.  Features use only what is known
before the appointment: smoothed no-show rates of the visit's department,
provider, visit type, weekday and hour on earlier dates of the training period,
the month, and the patient's outcomes on earlier dates.  The visit's own
status, completion, closure and count are never used, in training neither.

The patient history is aggregated to one row per patient and day before the
running window, so the window holds at most one row per calendar day of a
patient.  The model is Spark ML logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.operators.relational import bounded_broadcast
from carestar.sources.sinks import written_once

CUTOFF_DATE_KEY = 20190401
_SMOOTHING = 20.0

def _categorical() -> dict[str, F.Column]:
    """Visit attributes known before the appointment, each target-encoded."""
    return {
        "department": F.col("department_key").cast("string"),
        "provider": F.col("primary_visit_provider_durable_key").cast("string"),
        "visit_type": F.col("visit_type"),
        "weekday": F.col("day_of_week"),
        "hour": F.floor(F.col("appointment_time_of_day_key") / 100).cast("string"),
    }


def labelled_visits(visits: DataFrame, profiles: DataFrame, date_dim: DataFrame) -> DataFrame:
    prof = profiles.select(F.col("appointment_profile_key").alias("_p"), F.col("appointment_status").alias("_s"))
    rows = visits.join(bounded_broadcast(prof), F.col("appointment_profile_key") == F.col("_p"))
    rows = rows.where(F.col("_s").isin("No Show", "Completed", "Arrived")).withColumn(
        "Label", (F.col("_s") == "No Show").cast("int")
    )
    days = date_dim.select(F.col("date_key").alias("_dk"), "day_of_week", "date_value")
    return rows.join(bounded_broadcast(days), F.col("appointment_date_key") == F.col("_dk"), "left")


def _patient_history(rows: DataFrame) -> DataFrame:
    """Per visit, the patient's labelled visits and no-shows on earlier dates."""
    daily = rows.groupBy("patient_durable_key", "appointment_date_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Label").alias("_ns")
    )
    earlier = (
        Window.partitionBy("patient_durable_key")
        .orderBy("appointment_date_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily.select(
        "patient_durable_key",
        "appointment_date_key",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("double").alias("prior_visits"),
        F.coalesce(F.sum("_ns").over(earlier), F.lit(0)).cast("double").alias("prior_no_shows"),
    )


def _earlier_outcomes(rows: DataFrame, cutoff: int, *by: str) -> DataFrame:
    """Per day and ``by``, the no-shows and visits of the training period on earlier days.

    ``_day`` is the appointment's date key, or ``cutoff`` for all later ones.  The
    running window holds at most one row per day.
    """
    known = F.col("appointment_date_key") < cutoff
    daily = rows.groupBy(*by, "_day").agg(
        F.count_if(known & (F.col("Label") == 1)).alias("_pos"), F.count_if(known).alias("_cnt")
    )
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        *by, "_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_pos", "_cnt")]
    )


def _features(rows: DataFrame, cutoff: int) -> tuple[DataFrame, list[str]]:
    names = []
    rows = rows.withColumn("_day", F.least("appointment_date_key", F.lit(cutoff)))
    overall = _earlier_outcomes(rows, cutoff).select("_day", ((F.col("_pos") + 1) / (F.col("_cnt") + 2)).alias("_base"))
    rows = rows.join(bounded_broadcast(overall), "_day")
    base_rate = F.col("_base")
    for name, expr in _categorical().items():
        rows = rows.withColumn("_v", expr)
        seen = _earlier_outcomes(rows, cutoff, "_v").withColumnsRenamed({"_v": "_seen_v", "_day": "_seen_day"})
        same = F.col("_v").eqNullSafe(F.col("_seen_v")) & (F.col("_day") == F.col("_seen_day"))
        rate = (F.col("_pos") + base_rate * _SMOOTHING) / (F.col("_cnt") + _SMOOTHING)
        rows = rows.join(bounded_broadcast(seen), same).withColumn(f"{name}_rate", rate)
        rows = rows.drop("_v", "_seen_v", "_seen_day", "_pos", "_cnt")
        names.append(f"{name}_rate")
    rows = rows.withColumn(
        "prior_rate", (F.col("prior_no_shows") + base_rate * 2.0) / (F.col("prior_visits") + 2.0)
    ).withColumn("log_prior_visits", F.log1p("prior_visits")).withColumn(
        "month", F.month("date_value").cast("double")
    )
    names += ["prior_rate", "prior_no_shows", "log_prior_visits", "month"]
    return rows.fillna(0.0, subset=["month"]), names


def visit_features(
    visits: DataFrame, profiles: DataFrame, date_dim: DataFrame, cutoff: int = CUTOFF_DATE_KEY
) -> tuple[DataFrame, list[str]]:
    """Labelled visits with their features, and the features' names."""
    rows = labelled_visits(visits, profiles, date_dim)
    history = _patient_history(rows)
    return _features(rows.join(history, ["patient_durable_key", "appointment_date_key"], "left"), cutoff)


def no_show_scores(
    visits: DataFrame, profiles: DataFrame, date_dim: DataFrame, cutoff: int = CUTOFF_DATE_KEY
) -> DataFrame:
    """Train on labelled visits before ``cutoff`` and score those from ``cutoff`` on.

    Returns ``encounter_key, Label, NoShowProbability``; no rows if there is nothing
    to score.  Where all earlier visits had one outcome, every visit gets their smoothed rate.
    """
    rows, names = visit_features(visits, profiles, date_dim, cutoff)
    rows = written_once(rows.select("encounter_key", "appointment_date_key", "Label", *names), "visit-features")
    train = rows.where(F.col("appointment_date_key") < cutoff)
    score = rows.where(F.col("appointment_date_key") >= cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="Label", regParam=0.01, maxIter=50),
        ]
    )
    known = train.agg(F.count("*").alias("n"), F.count_if(F.col("Label") == 1).alias("missed")).first()
    if 0 < known["missed"] < known["n"]:
        _, scaler, regression = pipeline.fit(train).stages
        # As a column expression the model needs nothing on the executors but its numbers.
        factors = [c / s if s else 0.0 for c, s in zip(regression.coefficients.toArray().tolist(), scaler.std.toArray().tolist())]
        margin = sum((F.col(name) * factor for name, factor in zip(names, factors)), F.lit(float(regression.intercept)))
        probability = 1 / (1 + F.exp(-margin))
    else:  # one outcome or none teaches no more than a rate
        probability = F.lit((known["missed"] + 1) / (known["n"] + 2))
    return score.select("encounter_key", F.col("Label").cast("int").alias("Label"), probability.cast("double").alias("NoShowProbability"))
