"""Charge analytics over current charge lines (latest extract, type exactly 'Charge').

All of these are aggregations with map-side partial aggregation, so a hot
procedure code or a sentinel provider holding a large share of the lines
is combined in every map task before the shuffle.  Per-group ranking and
lookback work runs on the aggregated rows, never on raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import week_start, with_calendar
from carestar.functions.labels import charge_category
from carestar.operators.relational import bounded_broadcast, top_n_per_group
from carestar.params import HOSPITAL, PROFESSIONAL
from carestar.plans.transactions import current_charges, current_transactions
from carestar.sources.sinks import written_once


def _distinct_positive(col: str) -> F.Column:
    return F.count_distinct(F.when(F.col(col) > 0, F.col(col)))


def _lag_days() -> F.Column:
    return F.datediff(F.to_date("posted_at"), F.col("ServiceDate")).cast("int")


def _area_of(df: DataFrame, departments: DataFrame, key_col: str) -> DataFrame:
    areas = departments.select(
        F.col("department_key").alias("_area_dept"), F.col("service_area_epic_id").alias("ServiceAreaEpicId")
    )
    return df.join(bounded_broadcast(areas), F.col(key_col) == F.col("_area_dept"), "left").drop("_area_dept")


def monthly_charge_totals(transactions: DataFrame, departments: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Net charges per service month, service area and billing system."""
    lines = with_calendar(current_charges(transactions), date_dim, "service_date_key", "Service")
    lines = _area_of(lines, departments, "department_key")
    return lines.groupBy(
        F.col("ServiceYearMonth").alias("YearMonth"),
        "ServiceAreaEpicId",
        F.col("billing_system_type").alias("BillingSystemType"),
    ).agg(
        F.sum("amount").alias("NetAmount"),
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(F.col("amount") != 0).alias("NonZeroLines"),
        F.sum("billing_procedure_quantity").alias("Quantity"),
        _distinct_positive("encounter_key").alias("Encounters"),
    )


def department_charge_summary(transactions: DataFrame, departments: DataFrame) -> DataFrame:
    """Professional, hospital and other net charges per service department."""
    system = F.col("billing_system_type")

    def net(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    other = system.isNull() | ~system.isin(PROFESSIONAL, HOSPITAL)
    sums = current_charges(transactions).groupBy(
        F.col("service_department_key").alias("ServiceDepartmentKey")
    ).agg(
        net(system == PROFESSIONAL).alias("PBNetAmount"),
        net(system == HOSPITAL).alias("HBNetAmount"),
        net(other).alias("OtherNetAmount"),
        _distinct_positive("patient_durable_key").alias("Patients"),
        _distinct_positive("encounter_key").alias("Encounters"),
    )
    names = departments.select(F.col("department_key").alias("_dk"), F.col("department_name").alias("DepartmentName"))
    joined = sums.join(bounded_broadcast(names), F.col("ServiceDepartmentKey") == F.col("_dk"), "left")
    return joined.select(
        "ServiceDepartmentKey", "DepartmentName", "PBNetAmount", "HBNetAmount", "OtherNetAmount", "Patients", "Encounters"
    )


def provider_productivity(transactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per service provider and month: encounters, non-zero lines, net amount, days worked."""
    lines = with_calendar(current_charges(transactions), date_dim, "service_date_key", "Service")
    return lines.groupBy(
        F.col("service_provider_durable_key").alias("ServiceProviderDurableKey"),
        F.col("ServiceYearMonth").alias("YearMonth"),
    ).agg(
        _distinct_positive("encounter_key").alias("Encounters"),
        F.count_if(F.col("amount") != 0).alias("NonZeroLines"),
        F.sum("amount").alias("NetAmount"),
        F.count_distinct("service_date_key").alias("WorkedDays"),
    )


def transaction_type_totals(transactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Lines and net amount per posting month, stored transaction type and billing system."""
    lines = with_calendar(current_transactions(transactions), date_dim, "post_date_key", "Post", how="left")
    return lines.groupBy(
        F.col("PostYearMonth").alias("PostMonth"),
        F.col("transaction_type").alias("TransactionType"),
        F.col("billing_system_type").alias("BillingSystemType"),
    ).agg(F.count(F.lit(1)).alias("Lines"), F.sum("amount").alias("NetAmount"))


def top_procedure_codes_by_department(transactions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes with the largest net charges per service department (ties by code)."""
    totals = (
        current_charges(transactions)
        .where(F.col("billing_procedure_code").isNotNull())
        .groupBy(
            F.col("service_department_key").alias("ServiceDepartmentKey"),
            F.col("billing_procedure_code").alias("BillingProcedureCode"),
        )
        .agg(F.sum("amount").alias("NetAmount"), F.count(F.lit(1)).alias("Lines"))
    )
    ranked = top_n_per_group(
        totals,
        ["ServiceDepartmentKey"],
        [F.desc_nulls_last("NetAmount"), F.asc("BillingProcedureCode")],
        n,
        "Rank",
    )
    return ranked.select(
        "ServiceDepartmentKey", F.col("Rank").cast("int").alias("Rank"), "BillingProcedureCode", "NetAmount", "Lines"
    )


def procedure_code_totals(transactions: DataFrame) -> DataFrame:
    """Volume and net value of every procedure code per billing system."""
    return current_charges(transactions).groupBy(
        F.col("billing_procedure_code").alias("BillingProcedureCode"),
        F.col("billing_system_type").alias("BillingSystemType"),
    ).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(F.col("amount") != 0).alias("NonZeroLines"),
        F.sum("amount").alias("NetAmount"),
        F.sum("billing_procedure_quantity").alias("NetQuantity"),
        _distinct_positive("encounter_key").alias("Encounters"),
    )


def location_charge_rollup(transactions: DataFrame, departments: DataFrame) -> DataFrame:
    """Net charges per location and billing system across the location's departments.

    The lines are first added up per department, system and encounter.  Departments and
    encounters are then counted apart, so that no task holds every line once per count.
    """
    depts = departments.select(
        F.col("department_key").alias("_dk"), F.col("location_epic_id").alias("LocationEpicId"), "location_name"
    )
    sums = current_charges(transactions).groupBy(
        "service_department_key", F.col("billing_system_type").alias("BillingSystemType"), "encounter_key"
    ).agg(F.sum("amount").alias("amount"))
    sums = written_once(sums, "location-charges")
    group, by_department = ["LocationEpicId", "BillingSystemType"], F.col("service_department_key") == F.col("_dk")
    totals = (
        sums.groupBy("service_department_key", "BillingSystemType")
        .agg(F.sum("amount").alias("amount"))
        .join(bounded_broadcast(depts), by_department)
        .groupBy(*group)
        .agg(
            F.min("location_name").alias("LocationName"),
            F.sum("amount").cast("decimal(28,2)").alias("NetAmount"),
            F.count_distinct("service_department_key").alias("Departments"),
        )
    )
    encounters = (
        sums.join(bounded_broadcast(depts), by_department)
        .groupBy(F.col("LocationEpicId").alias("_location"), F.col("BillingSystemType").alias("_system"))
        .agg(_distinct_positive("encounter_key").alias("Encounters"))
    )
    same = F.col("LocationEpicId").eqNullSafe(F.col("_location")) & F.col("BillingSystemType").eqNullSafe(F.col("_system"))
    return totals.join(encounters, same).select(*group, "LocationName", "NetAmount", "Departments", "Encounters")


def encounter_charge_span(transactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per charged encounter: first and last service date key, lines, longest posting lag."""
    lines = current_charges(transactions).where(F.col("encounter_key") > 0)
    lines = with_calendar(lines, date_dim, "service_date_key", "Service")
    return lines.groupBy("encounter_key").agg(
        F.min("service_date_key").alias("FirstServiceDateKey"),
        F.max("service_date_key").alias("LastServiceDateKey"),
        F.count(F.lit(1)).alias("Lines"),
        F.max(_lag_days()).alias("MaxLagDays"),
    )


def weekly_charge_change(transactions: DataFrame, departments: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Net charges per service area and week (Monday start) with the change from the week before."""
    lines = with_calendar(current_charges(transactions), date_dim, "service_date_key", "Service")
    lines = _area_of(lines, departments, "department_key")
    weekly = lines.groupBy("ServiceAreaEpicId", week_start(F.col("ServiceDate")).alias("WeekStart")).agg(
        F.sum("amount").alias("NetAmount")
    )
    prev = weekly.select(
        F.col("ServiceAreaEpicId").alias("_area"),
        F.date_add("WeekStart", 7).alias("_week"),
        F.col("NetAmount").alias("PrevNetAmount"),
    )
    joined = weekly.join(
        prev,
        F.col("ServiceAreaEpicId").eqNullSafe(F.col("_area")) & (F.col("WeekStart") == F.col("_week")),
        "left",
    )
    return joined.select(
        "ServiceAreaEpicId",
        "WeekStart",
        "NetAmount",
        "PrevNetAmount",
        (F.col("NetAmount") - F.col("PrevNetAmount")).alias("Change"),
    )


def charge_lag_percentiles(transactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Median and 90th-percentile days from service to posting per service department.

    ``percentile_disc`` keeps a count per distinct lag value, merged map-side,
    so its state is bounded by the number of distinct lags, not by lines.
    """
    lines = with_calendar(current_charges(transactions), date_dim, "service_date_key", "Service")
    lines = lines.withColumn("LagDays", _lag_days())
    return lines.groupBy(F.col("service_department_key").alias("ServiceDepartmentKey")).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY LagDays)").cast("int").alias("P50LagDays"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY LagDays)").cast("int").alias("P90LagDays"),
    )


def heavy_hitter_procedure_codes(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Codes making up at least ``min_share`` of all current charge lines (NULL codes in the total).

    Counts are exact: a partial-aggregated count per code, compared with the
    total line count from a scalar subquery.
    """
    lines = current_charges(transactions)
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = (
        lines.where(F.col("billing_procedure_code").isNotNull())
        .groupBy(F.col("billing_procedure_code").alias("BillingProcedureCode"))
        .agg(F.count(F.lit(1)).alias("Lines"))
    )
    return counts.where(F.col("Lines") >= F.lit(min_share) * total).select(
        "BillingProcedureCode", "Lines", (F.col("Lines") / total).cast("double").alias("Share")
    )


def charge_amount_outliers(
    transactions: DataFrame, min_lines: int = 20, factor: float = 10.0
) -> DataFrame:
    """Charge lines whose unit amount is at least ``factor`` times their code's lower median.

    The median per (code, billing system) is an exact ``percentile_disc``
    aggregate (counts per distinct unit amount, merged map-side).  Lines meet
    their group's median through a join; a hot code's lines are split across
    tasks by AQE's skew-join handling instead of one window partition.
    """
    lines = (
        current_charges(transactions)
        .where(
            F.col("billing_procedure_code").isNotNull()
            & (F.col("amount") > 0)
            & (F.col("billing_procedure_quantity") > 0)
        )
        .withColumn("UnitAmount", F.col("amount").cast("double") / F.col("billing_procedure_quantity"))
    )
    medians = (
        lines.groupBy("billing_procedure_code", "billing_system_type")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY UnitAmount)").alias("MedianUnitAmount"),
        )
        .where(F.col("_n") >= min_lines)
        .select(
            F.col("billing_procedure_code").alias("_code"),
            F.col("billing_system_type").alias("_system"),
            "MedianUnitAmount",
        )
    )
    joined = lines.join(
        medians,
        (F.col("billing_procedure_code") == F.col("_code"))
        & F.col("billing_system_type").eqNullSafe(F.col("_system")),
    )
    return joined.where(F.col("UnitAmount") >= factor * F.col("MedianUnitAmount")).select(
        "billing_transaction_key",
        F.col("billing_procedure_code").alias("BillingProcedureCode"),
        F.col("billing_system_type").alias("BillingSystemType"),
        F.col("amount").alias("Amount"),
        F.col("billing_procedure_quantity").alias("Quantity"),
        "UnitAmount",
        F.col("MedianUnitAmount").cast("double").alias("MedianUnitAmount"),
        (F.col("UnitAmount") / F.col("MedianUnitAmount")).alias("Ratio"),
    )


def reversal_netted_charges(transactions: DataFrame) -> DataFrame:
    """Groups of charge lines (encounter, system, account, code) that were posted and taken back."""
    groups = current_charges(transactions).groupBy(
        "encounter_key", "billing_system_type", "billing_account_key", "billing_procedure_code"
    ).agg(
        F.sum("amount").alias("_net"),
        F.count(F.lit(1)).alias("Lines"),
        F.count_if(F.col("amount") != 0).alias("NonZeroLines"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("GrossAmount"),
    )
    return groups.where((F.col("_net") == 0) & (F.col("NonZeroLines") > 0)).drop("_net")


def hb_pb_category_mix(encounters: DataFrame, transactions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Encounters per month and department by which billing systems carry non-zero charges."""
    counts = (
        current_charges(transactions)
        .where(F.col("amount") != 0)
        .groupBy(F.col("encounter_key").alias("_enc"))
        .agg(
            F.count_if(F.col("billing_system_type") == HOSPITAL).alias("_hb"),
            F.count_if(F.col("billing_system_type") == PROFESSIONAL).alias("_pb"),
        )
    )
    enc = encounters.where(F.col("encounter_key") > 0).select("encounter_key", "date_key", "department_key")
    enc = enc.join(counts, F.col("encounter_key") == F.col("_enc"), "left")
    enc = with_calendar(enc, date_dim, "date_key", "Encounter", how="left")
    return enc.groupBy(
        F.col("EncounterYearMonth").alias("YearMonth"),
        F.col("department_key").alias("DepartmentKey"),
        charge_category(F.col("_hb"), F.col("_pb")).alias("Category"),
    ).agg(F.count(F.lit(1)).alias("Encounters"))


def primary_account_mismatch(visits: DataFrame, transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Visits whose recorded hospital account is not among the accounts of their hospital charges."""
    # Lines without an encounter share one key; each account counts once, and only visits' keys go on to be grouped.
    lines = current_charges(transactions).where(F.col("billing_system_type") == HOSPITAL).select(
        "encounter_key", "billing_account_key"
    )
    lines = lines.distinct().join(visits.select("encounter_key"), "encounter_key", "left_semi")
    ids = accounts.where(F.col("billing_account_key") > 0).select(
        F.col("billing_account_key").alias("_acct"), "account_epic_id"
    )
    per_encounter = (
        lines.join(ids, F.col("billing_account_key") == F.col("_acct"), "left")
        .groupBy(F.col("encounter_key").alias("_enc"))
        .agg(F.array_sort(F.collect_set("account_epic_id")).alias("_ids"))
    )
    joined = visits.join(per_encounter, F.col("encounter_key") == F.col("_enc"))
    hospital_id = F.col("hospital_account_epic_id")
    return joined.select(
        "encounter_key",
        hospital_id.alias("VisitHospitalAccountEpicId"),
        F.when(F.size("_ids") > 0, F.array_join("_ids", ", ")).alias("ChargeAccountIds"),
        F.coalesce(F.array_contains("_ids", hospital_id), F.lit(False)).alias("Matches"),
    )


#: What two charge lines for one service have in common.
SERVICE = (
    "patient_durable_key",
    "service_date_key",
    "service_provider_durable_key",
    "billing_system_type",
    "billing_procedure_code",
    "amount",
    "billing_procedure_quantity",
)


def suspected_duplicate_charges(transactions: DataFrame, reversals: DataFrame) -> DataFrame:
    """Services with two or more equal charge lines that no reversal names.

    Encounter, account and department may differ: that is how such duplicates come about.
    """
    lines = current_charges(transactions).where(
        (F.col("amount") > 0) & F.col("billing_procedure_code").isNotNull() & (F.col("patient_durable_key") > 0) & (F.col("service_date_key") > 0)
    )
    named = reversals.select(F.explode(F.array("reversal_transaction_key", "original_transaction_key")).alias("billing_transaction_key"))
    kept = lines.join(named, "billing_transaction_key", "left_anti")
    alike = kept.groupBy(*SERVICE).agg(F.min("billing_transaction_key").alias("FirstTransactionKey"), F.count("*").alias("Lines")).where("Lines > 1")
    excess = (F.col("amount") * (F.col("Lines") - 1)).cast("decimal(28,2)")
    return alike.select("FirstTransactionKey", *SERVICE, "Lines", excess.alias("ExcessAmount"))


def encounter_codes(transactions: DataFrame) -> DataFrame:
    """The procedure codes that each encounter was charged for, without those taken back."""
    lines = current_charges(transactions).where((F.col("encounter_key") > 0) & F.col("billing_procedure_code").isNotNull())
    sums = lines.groupBy("encounter_key", F.col("billing_procedure_code").alias("code")).agg(F.sum("amount").alias("_net"))
    return sums.where("_net > 0").drop("_net")


def missing_companion_charges(transactions: DataFrame, least_encounters: int = 20, least_share: float = 0.8) -> DataFrame:
    """Encounters without a code that nearly always accompanies one of theirs.

    A companion has at least ``least_share`` of the encounters of the other code.  So
    a code is only paired with codes that are frequent enough for that, and of
    an encounter's pairs most are never made.
    """
    held = written_once(encounter_codes(transactions), "encounter-codes")
    counts = held.groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") >= least_encounters * least_share)
    counted = held.join(bounded_broadcast(counts), "code")
    one = counted.where(F.col("n") >= least_encounters).select("encounter_key", F.col("code").alias("BecauseOfCode"), F.col("n").alias("Encounters"))
    other = counted.select("encounter_key", F.col("code").alias("MissingCode"), F.col("n").alias("_n"))
    pairs = one.join(other, "encounter_key").where((F.col("BecauseOfCode") != F.col("MissingCode")) & (F.col("_n") >= F.col("Encounters") * least_share))
    together = pairs.groupBy("BecauseOfCode", "MissingCode", "Encounters").agg(F.count("*").alias("_both"))
    companions = together.withColumn("Share", F.col("_both") / F.col("Encounters")).where((F.col("Share") >= least_share) & (F.col("Share") < 1))
    expected = held.withColumnRenamed("code", "BecauseOfCode").join(bounded_broadcast(companions), "BecauseOfCode")
    missing = expected.join(held.withColumnRenamed("code", "MissingCode"), ["encounter_key", "MissingCode"], "left_anti")
    best = F.min(F.struct((-F.col("Share")).alias("_order"), "BecauseOfCode", "Encounters", "Share")).alias("best")
    return missing.groupBy("encounter_key", "MissingCode").agg(best).select("encounter_key", "MissingCode", "best.BecauseOfCode", "best.Encounters", "best.Share")


def charge_audit_sample(transactions: DataFrame, lines_per_provider: int = 30, seed: int = 2019) -> DataFrame:
    """A random sample of each billing provider's charge lines, with weights that project it to all of them.

    Lines are drawn by a hash of their key and ``seed``, so a rerun draws the same ones, and
    each task passes on no more than ``lines_per_provider`` lines of a provider.
    """
    provider = "billing_provider_durable_key"
    lines = current_charges(transactions).where("amount > 0").select("billing_transaction_key", provider, "encounter_key", "amount")
    lines = written_once(lines, "audited-lines")
    chance = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), "billing_transaction_key"), 256), 1, 15), 16, 10).cast("long")
    drawn = top_n_per_group(lines, [provider], [chance, F.col("billing_transaction_key")], lines_per_provider, "_rank").drop("_rank")
    totals = lines.groupBy(F.col(provider).alias("_provider")).agg(F.count("*").alias("ProviderLines"))
    weighed = drawn.join(totals, F.col(provider).eqNullSafe(F.col("_provider"))).drop("_provider")
    return weighed.withColumn("Weight", F.col("ProviderLines") / F.least("ProviderLines", F.lit(lines_per_provider)))
