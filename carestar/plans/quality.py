"""Data quality checks on the warehouse: orphans, sentinels, versions, MRNs, validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.dates import known_dates
from carestar.operators.relational import bounded_broadcast
from carestar.params import CHARGE
from carestar.plans.dimensions import current_patients, current_providers, service_departments
from carestar.plans.transactions import current_charges, current_transactions
from carestar.sources.warehouse import Warehouse

FACT_TABLES = ("encounter_fact", "visit_fact", "billing_account_fact", "billing_transaction_fact")

# (table, column, target) for each fact foreign key; targets are named in _targets().
FOREIGN_KEYS = (
    ("encounter_fact", "date_key", "date"),
    ("encounter_fact", "patient_durable_key", "patient"),
    ("encounter_fact", "provider_durable_key", "provider"),
    ("encounter_fact", "department_key", "department"),
    ("encounter_fact", "place_of_service_key", "place"),
    ("visit_fact", "encounter_key", "encounter"),
    ("visit_fact", "appointment_date_key", "date"),
    ("visit_fact", "closed_date_key", "date"),
    ("visit_fact", "appointment_profile_key", "profile"),
    ("visit_fact", "patient_durable_key", "patient"),
    ("visit_fact", "primary_visit_provider_durable_key", "provider"),
    ("visit_fact", "department_key", "department"),
    ("billing_account_fact", "patient_durable_key", "patient"),
    ("billing_transaction_fact", "encounter_key", "encounter"),
    ("billing_transaction_fact", "service_date_key", "date"),
    ("billing_transaction_fact", "post_date_key", "date"),
    ("billing_transaction_fact", "patient_durable_key", "patient"),
    ("billing_transaction_fact", "service_provider_durable_key", "provider"),
    ("billing_transaction_fact", "billing_provider_durable_key", "provider"),
    ("billing_transaction_fact", "department_key", "department"),
    ("billing_transaction_fact", "service_department_key", "department"),
    ("billing_transaction_fact", "billing_account_key", "account"),
)


def _targets(w: Warehouse) -> DataFrame:
    """Every existing member key, tagged by target kind (sentinel members included)."""
    parts = [
        ("date", w.date_dim, "date_key"),
        ("patient", w.patient_dim, "durable_key"),
        ("provider", w.provider_dim, "durable_key"),
        ("department", w.department_dim, "department_key"),
        ("place", w.place_of_service_dim, "place_of_service_key"),
        ("profile", w.appointment_profile_dim, "appointment_profile_key"),
        ("encounter", w.encounter_fact, "encounter_key"),
        ("account", w.billing_account_fact, "billing_account_key"),
    ]
    frames = [df.select(F.lit(kind).alias("_target"), F.col(col).alias("_member")) for kind, df, col in parts]
    return reduce(DataFrame.unionByName, frames).where(F.col("_member").isNotNull()).distinct()


def _unpivot(df: DataFrame, table: str, columns: list[tuple[str, str]]) -> DataFrame:
    """One row per (stored row, checked column): table, column, target, value."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(col).alias("ColumnName"), F.lit(target).alias("_target"), F.col(col).alias("_value")
                )
                for col, target in columns
            ]
        )
    ).alias("_kv")
    return df.select(pairs).select(F.lit(table).alias("TableName"), "_kv.*")


def referential_orphans(w: Warehouse) -> DataFrame:
    """Per fact foreign key: non-NULL values checked, orphan rows and distinct orphan keys.

    Each fact table is scanned once; its checked columns are unpivoted and
    pre-aggregated to (column, value, rows) before meeting the member keys.
    """
    per_value = []
    for table in FACT_TABLES:
        cols = [(c, t) for tab, c, t in FOREIGN_KEYS if tab == table]
        vals = _unpivot(getattr(w, table), table, cols).where(F.col("_value").isNotNull())
        per_value.append(vals.groupBy("TableName", "ColumnName", "_target", "_value").agg(F.count(F.lit(1)).alias("_rows")))
    values = reduce(DataFrame.unionByName, per_value)
    members = _targets(w).withColumn("_exists", F.lit(True))
    joined = values.join(
        members.withColumnRenamed("_target", "_target_m"),
        (F.col("_target") == F.col("_target_m")) & (F.col("_value") == F.col("_member")),
        "left",
    )
    orphan = F.col("_exists").isNull()
    out = joined.groupBy("TableName", "ColumnName").agg(
        F.sum("_rows").alias("RowsChecked"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("OrphanRows"),
        F.count_if(orphan).alias("OrphanKeys"),
    )
    checked = w.spark.createDataFrame(
        [(t, c) for t, c, _ in FOREIGN_KEYS], "TableName string, ColumnName string"
    )
    return checked.join(out, ["TableName", "ColumnName"], "left").select(
        "TableName",
        "ColumnName",
        F.coalesce("RowsChecked", F.lit(0)).cast("bigint").alias("RowsChecked"),
        F.coalesce("OrphanRows", F.lit(0)).cast("bigint").alias("OrphanRows"),
        F.coalesce("OrphanKeys", F.lit(0)).cast("bigint").alias("OrphanKeys"),
    )


def sentinel_key_usage(w: Warehouse) -> DataFrame:
    """Rows per (fact table, key column, stored value below 1), copies included."""
    parts = []
    for table in FACT_TABLES:
        df = getattr(w, table)
        cols = [
            f.name
            for f in df.schema.fields
            if f.name.endswith("_key")
            and isinstance(f.dataType, T.LongType)
            and f.name != "appointment_time_of_day_key"
        ]
        vals = _unpivot(df, table, [(c, "") for c in cols]).where(F.col("_value") < 1)
        parts.append(vals)
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("TableName", "ColumnName", F.col("_value").alias("KeyValue"))
        .agg(F.count(F.lit(1)).alias("Rows"))
    )


def provider_current_version_conflicts(providers: DataFrame) -> DataFrame:
    """Provider durable keys with no current version or more than one."""
    out = providers.groupBy(F.col("durable_key").alias("DurableKey")).agg(
        F.count_if(F.col("is_current") == 1).alias("CurrentVersions"), F.count(F.lit(1)).alias("Versions")
    )
    return out.where(F.col("CurrentVersions") != 1)


def patient_current_version_conflicts(patients: DataFrame) -> DataFrame:
    """Patient durable keys with no current version or more than one, with their distinct current MRNs."""
    current = F.col("is_current") == 1
    out = patients.groupBy(F.col("durable_key").alias("DurableKey")).agg(
        F.count_if(current).alias("CurrentVersions"),
        F.count(F.lit(1)).alias("Versions"),
        F.count_distinct(F.when(current, F.col("primary_mrn"))).alias("CurrentMrns"),
    )
    return out.where(F.col("CurrentVersions") != 1)


def normal_mrn(mrn: F.Column) -> F.Column:
    """An MRN without surrounding spaces and then without leading zeros."""
    return F.regexp_replace(F.btrim(mrn, F.lit(" ")), r"^0+", "")


def patient_mrn_variants(patients: DataFrame) -> DataFrame:
    """Patients whose versions spell the MRN in more than one way."""
    rows = patients.where(F.col("primary_mrn").isNotNull()).withColumn("_normal", normal_mrn(F.col("primary_mrn")))
    out = rows.groupBy(F.col("durable_key").alias("DurableKey")).agg(
        F.count_distinct("primary_mrn").alias("Spellings"),
        F.count_distinct("_normal").alias("NormalForms"),
        F.min("_normal").alias("NormalMrn"),
    )
    return out.where(F.col("Spellings") > 1)


def charges_without_encounter(transactions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Current charge lines on a sentinel encounter ('unlinked') or on one with no row ('missing')."""
    cols = ["billing_transaction_key", "encounter_key", "service_date_key", "patient_durable_key", "billing_system_type", "amount"]
    lines = current_charges(transactions).select(*cols)
    unlinked = lines.where(F.col("encounter_key") < 1).withColumn("Reason", F.lit("unlinked"))
    missing = (
        lines.where(F.col("encounter_key") >= 1)
        .join(encounters.select("encounter_key"), "encounter_key", "left_anti")
        .select(*cols)
        .withColumn("Reason", F.lit("missing"))
    )
    return unlinked.unionByName(missing)


def visits_without_encounter(visits: DataFrame, encounters: DataFrame) -> DataFrame:
    """Visit rows whose encounter row has not arrived."""
    return visits.join(encounters.select("encounter_key"), "encounter_key", "left_anti").select(
        "encounter_key", "appointment_date_key", "department_key", "primary_visit_provider_durable_key", "encounter_type"
    )


VALID_TRANSACTION_TYPES = ("Charge", "Payment", "Adjustment")


def validated_transactions(transactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Current transactions with ``Reason``: the first rule broken, NULL for a clean row.

    Rules in order: bad_service_date, bad_type, no_system, no_code (a charge
    without a procedure code), no_quantity.
    """
    dates = known_dates(date_dim).select(F.col("date_key").alias("_dated"))
    rows = current_transactions(transactions).join(
        bounded_broadcast(dates), F.col("service_date_key") == F.col("_dated"), "left"
    )
    ttype = F.col("transaction_type")
    reason = (
        F.when(F.col("_dated").isNull(), F.lit("bad_service_date"))
        .when(ttype.isNull() | ~ttype.isin(*VALID_TRANSACTION_TYPES), F.lit("bad_type"))
        .when(F.col("billing_system_type").isNull(), F.lit("no_system"))
        .when((ttype == CHARGE) & F.col("billing_procedure_code").isNull(), F.lit("no_code"))
        .when(F.col("billing_procedure_quantity").isNull(), F.lit("no_quantity"))
    )
    return rows.withColumn("Reason", reason).drop("_dated")


def duplicate_current_members(eligible: DataFrame, w: Warehouse, area: str = "10") -> DataFrame:
    """Eligible visits whose provider, patient or department join would not match exactly once."""
    roles = [
        ("provider", "primary_visit_provider_durable_key", current_providers(w.provider_dim), "ProviderDurableKey"),
        ("patient", "patient_durable_key", current_patients(w.patient_dim), "DurableKey"),
        ("department", "department_key", service_departments(w.department_dim, area), "ServiceDepartmentKey"),
    ]
    parts = []
    for name, fk, members, key in roles:
        counts = members.groupBy(F.col(key).alias("_member")).agg(F.count(F.lit(1)).alias("_n"))
        matched = eligible.select("encounter_key", fk).join(counts, F.col(fk) == F.col("_member"), "left")
        parts.append(
            matched.select(
                "encounter_key", F.lit(name).alias("Role"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("Matches")
            )
        )
    return reduce(DataFrame.unionByName, parts).where(F.col("Matches") != 1)
