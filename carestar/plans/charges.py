"""Charges: detail per grain, ranked accounts, per-grain summary, per-encounter counts.

The grain G of a charge is its service date, patient, service provider,
billing provider, encounter and service department.  Every grouping and
window here has the encounter key in its keys (and so do the scope tags), so
after the one shuffle on ``EncounterKey`` that the encounter join needs, the
aggregates, the account ranking and the summary join reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.labels import charge_category
from carestar.operators.relational import any_null, bounded_broadcast, top_n_per_group
from carestar.params import HOSPITAL, PROFESSIONAL
from carestar.plans.scope import AREA_TAG, TAGS, Scope

GRAIN = (
    "ServiceDateKey",
    "PatientDurableKey",
    "ServiceProviderDurableKey",
    "BillingProviderDurableKey",
    "EncounterKey",
    "ServiceDepartmentKey",
)

DETAIL_KEYS = GRAIN + ("BillingSystemType", "BillingAccountKey", "BillingProcedureCode")

#: The transaction column behind each detail key.
SOURCE_NAMES = {
    "ServiceDateKey": "service_date_key",
    "PatientDurableKey": "patient_durable_key",
    "ServiceProviderDurableKey": "service_provider_durable_key",
    "BillingProviderDurableKey": "billing_provider_durable_key",
    "EncounterKey": "encounter_key",
    "ServiceDepartmentKey": "service_department_key",
    "BillingSystemType": "billing_system_type",
    "BillingAccountKey": "billing_account_key",
    "BillingProcedureCode": "billing_procedure_code",
}


#: The transaction columns that the charge detail is built from.
DETAIL_SOURCE = (*SOURCE_NAMES.values(), "department_key", "amount", "billing_procedure_quantity")


def of_known_encounters(charge_lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Charge lines with a positive encounter key that exists."""
    existing = encounters.where(F.col("encounter_key") > 0).select("encounter_key")
    return charge_lines.where(F.col("encounter_key") > 0).join(existing, "encounter_key", "left_semi")


def scoped_charge_detail(
    charge_lines: DataFrame,
    encounters: DataFrame | None,
    departments: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Net charges per scope tags, grain, billing system, account and procedure code.

    ``charge_lines`` are current charge lines (see ``current_charges``); a job
    that runs several windows stages those ``of_known_encounters`` once, and gives
    no ``encounters``.  Kept: lines with a service
    date in a window, an existing encounter with a positive key, and a
    transaction department (not the service department) in a covered area.
    Measures: summed amount and quantity, and the count of non-zero amounts.
    """
    lines = scope.restrict(charge_lines, "service_date_key")
    area = F.col("service_area_epic_id")
    in_area = departments.where(F.array_contains(scope.area_array(departments), area)).select(
        F.col("department_key").alias("_dept"), area.alias(AREA_TAG)
    )
    lines = lines.join(bounded_broadcast(in_area), F.col("department_key") == F.col("_dept")).drop("_dept")
    if encounters is not None:
        lines = of_known_encounters(lines, encounters)
    return lines.groupBy(*TAGS, *[F.col(src).alias(dst) for dst, src in SOURCE_NAMES.items()]).agg(
        F.sum("amount").alias("ChargeAmount"),
        F.sum("billing_procedure_quantity").alias("BillingProcedureQuantity"),
        F.count_if(F.col("amount") != 0).cast("bigint").alias("ChargeCount"),
    )


def scoped_ranked_accounts(detail: DataFrame) -> DataFrame:
    """Accounts of each (tags, grain, billing system) numbered by net charge, largest first.

    Ties go to the lower account key; a NULL account key comes last.
    """
    part = [*TAGS, *GRAIN, "BillingSystemType"]
    totals = detail.groupBy(*part, "BillingAccountKey").agg(F.sum("ChargeAmount").alias("_total"))
    ranked = top_n_per_group(
        totals,
        part,
        [F.desc_nulls_last("_total"), F.asc_nulls_last("BillingAccountKey")],
        None,
        "Line",
    )
    return ranked.select(
        *TAGS,
        "BillingAccountKey",
        "BillingSystemType",
        "EncounterKey",
        "ServiceProviderDurableKey",
        "BillingProviderDurableKey",
        "ServiceDateKey",
        "PatientDurableKey",
        "ServiceDepartmentKey",
        F.col("Line").cast("int").alias("Line"),
    )


def _codes(system: str) -> F.Column:
    """Procedure codes of one system with a non-zero net quantity, largest amount first, then code.

    ``listagg ... WITHIN GROUP`` sorts inside the aggregate; a group is one
    grain's codes, so the buffer stays small.  NULL codes are skipped and an
    empty list is NULL.
    """
    return F.expr(
        "listagg(CASE WHEN BillingSystemType = '%s' AND BillingProcedureQuantity <> 0 "
        "THEN BillingProcedureCode END, ', ') "
        "WITHIN GROUP (ORDER BY ChargeAmount DESC, BillingProcedureCode)" % system
    )


def _system_sum(system: str, col: str) -> F.Column:
    return F.sum(F.when(F.col("BillingSystemType") == system, F.col(col)))


def scoped_charge_summary(detail: DataFrame) -> DataFrame:
    """One row per (tags, grain) with PB and HB totals, primary accounts and code lists.

    Totals cover all accounts of a system; the primary account is the rank-1
    account.  When any grain column is NULL the grain matches nothing by
    equality, so its accounts and code lists are NULL while its sums stay.
    """
    keys = [*TAGS, *GRAIN]
    sums = detail.groupBy(*keys).agg(
        _system_sum(PROFESSIONAL, "ChargeAmount").alias("PBChargeAmount"),
        _system_sum(PROFESSIONAL, "BillingProcedureQuantity").alias("PBProcedureQuantity"),
        _system_sum(PROFESSIONAL, "ChargeCount").alias("PBChargeCount"),
        _codes(PROFESSIONAL).alias("_pb_codes"),
        _system_sum(HOSPITAL, "ChargeAmount").alias("HBChargeAmount"),
        _system_sum(HOSPITAL, "BillingProcedureQuantity").alias("HBProcedureQuantity"),
        _system_sum(HOSPITAL, "ChargeCount").alias("HBChargeCount"),
        _codes(HOSPITAL).alias("_hb_codes"),
    )
    primary = (
        scoped_ranked_accounts(detail)
        .where(F.col("Line") == 1)
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("BillingSystemType") == PROFESSIONAL, F.col("BillingAccountKey"))).alias(
                "PBBillingAccountKey"
            ),
            F.max(F.when(F.col("BillingSystemType") == HOSPITAL, F.col("BillingAccountKey"))).alias(
                "HBBillingAccountKey"
            ),
        )
    )
    blank = any_null(*GRAIN)
    joined = sums.join(primary, keys, "left")
    return joined.select(
        *keys,
        "PBBillingAccountKey",
        "PBChargeAmount",
        "PBProcedureQuantity",
        "PBChargeCount",
        F.when(~blank, F.col("_pb_codes")).alias("PBBillingCodes"),
        "HBBillingAccountKey",
        "HBChargeAmount",
        "HBProcedureQuantity",
        "HBChargeCount",
        F.when(~blank, F.col("_hb_codes")).alias("HBBillingCodes"),
    )


def scoped_encounter_charge_counts(summary: DataFrame) -> DataFrame:
    """PB and HB non-zero charge counts per (tags, encounter) over all its grains."""
    return summary.groupBy(*TAGS, "EncounterKey").agg(
        F.sum("PBChargeCount").alias("EncPBChargeCount"),
        F.sum("HBChargeCount").alias("EncHBChargeCount"),
    )


def encounter_charge_category(counts: DataFrame) -> DataFrame:
    """Classify each charged encounter by which billing systems carry non-zero charges."""
    return counts.select(
        "EncounterKey",
        charge_category(F.col("EncHBChargeCount"), F.col("EncPBChargeCount")).alias(
            "EncounterCSNAssociatedChargesCategory"
        ),
    )
