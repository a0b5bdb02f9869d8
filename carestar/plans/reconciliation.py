"""Tie the report to the ledger: where each charge line went, or why it is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.relational import bounded_broadcast
from carestar.params import HOSPITAL, PROFESSIONAL, ReportParams
from carestar.plans.charges import GRAIN, SOURCE_NAMES
from carestar.plans.report import ReportInputs, charge_rows_per_grain, report_inputs, window_scope
from carestar.plans.transactions import current_charges_between
from carestar.sources.sinks import written_once
from carestar.sources.warehouse import Warehouse

_MEASURES = ("amount", "billing_procedure_quantity")


def _known(rows: DataFrame, members: DataFrame, member: str, key: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether the column ``key`` names one of ``members``."""
    keys = members.select(F.col(member).alias("_member")).distinct().withColumn(flag, F.lit(True))
    joined = rows.join(bounded_broadcast(keys), F.col(key) == F.col("_member"), "left").drop("_member")
    return joined.withColumn(flag, F.coalesce(flag, F.lit(False)))


def _encounters(inp: ReportInputs) -> DataFrame:
    """One row per encounter: is it reportable, and are its appointment's provider and department known?"""
    usable = inp.visits.join(inp.statuses, F.col("appointment_profile_key") == F.col("AppointmentProfileKey"), "left_semi")
    visits = usable.select("encounter_key", F.col("primary_visit_provider_durable_key").alias("_provider"), "department_key")
    others = inp.non_visits.select("encounter_key", F.col("provider_durable_key").alias("_provider"), "department_key")
    reportable = visits.unionByName(others)
    reportable = _known(reportable, inp.providers, "ProviderDurableKey", "_provider", "_provider_known")
    reportable = _known(reportable, inp.departments, "ServiceDepartmentKey", "department_key", "_department_known")
    existing = inp.encounters.select(F.col("e_enc").alias("_enc"), F.lit(True).alias("_exists"))
    both = existing.unionByName(
        reportable.select(F.col("encounter_key").alias("_enc"), F.lit(True).alias("_reportable"), "_provider_known", "_department_known"),
        allowMissingColumns=True,
    )
    flags = ("_exists", "_reportable", "_provider_known", "_department_known")
    return both.groupBy("_enc").agg(*[F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag) for flag in flags])


def encounter_charge_report_reconciliation(w: Warehouse, params: ReportParams = ReportParams()) -> DataFrame:
    """Every current charge line of the window and area, its ``Outcome`` and the report rows that include it.

    ``Outcome`` is ``reported`` or the first obstacle on the way into the report.
    ``ReportRows`` is counted in the report itself, not derived from the outcome, so
    the two check each other, and ``amount * ReportRows`` adds up to the report's
    ``TotalChargeAmount``.  A repeated provider, department or patient gives a line several rows.
    """
    scope = window_scope(w, params)
    area = w.department_dim.where(F.col("service_area_epic_id") == params.service_area).select("department_key")
    lines = current_charges_between(w.billing_transaction_fact, *scope.bounds()).join(bounded_broadcast(area), "department_key", "left_semi")
    columns = ("billing_transaction_key", "department_key", *SOURCE_NAMES.values(), *_MEASURES)
    lines = written_once(lines.select(*columns), "reconciled-lines")
    inp = report_inputs(w, scope, lines)

    # Lines without an encounter share a few sentinel keys, which no task should gather in a join.
    reachable = F.coalesce(F.col("encounter_key") > 0, F.lit(False))
    result = ("billing_transaction_key", "encounter_key", "billing_system_type", F.col("amount").cast("decimal(18,2)").alias("amount"))
    lost = lines.where(~reachable).select(*result, F.lit("no encounter").alias("Outcome"), F.lit(0).cast("bigint").alias("ReportRows"))

    rows = lines.where(reachable).join(_encounters(inp), F.col("encounter_key") == F.col("_enc"), "left")
    rows = _known(rows, inp.providers, "ProviderDurableKey", "service_provider_durable_key", "_service_known")
    rows = _known(rows, inp.providers, "ProviderDurableKey", "billing_provider_durable_key", "_billing_known")
    rows = _known(rows, inp.departments, "ServiceDepartmentKey", "service_department_key", "_place_known")
    rows = _known(rows, inp.patients, "pat_key", "patient_durable_key", "_patient_known")
    rows = rows.join(charge_rows_per_grain(inp), [F.col(SOURCE_NAMES[name]) == F.col(name) for name in GRAIN], "left")
    billed = F.coalesce(F.col("billing_system_type").isin(PROFESSIONAL, HOSPITAL), F.lit(False))
    outcome = (
        F.when(~F.coalesce("_exists", F.lit(False)), "no encounter")
        .when(~F.col("_reportable"), "not reportable")
        .when(~(F.col("_service_known") & F.col("_billing_known") & F.col("_provider_known")), "no provider")
        .when(~(F.col("_place_known") & F.col("_department_known")), "no department")
        .when(~F.col("_patient_known"), "no patient")
        .when(~billed, "other system")
        .otherwise("reported")
    )
    included = F.when(billed, F.coalesce("ReportRows", F.lit(0))).otherwise(0).cast("bigint")
    return rows.select(*result, outcome.alias("Outcome"), included.alias("ReportRows")).unionByName(lost)
