"""Ready-to-run queries: each takes a SparkSession and the folder holding the
warehouse tables (``{base}/{table}.parquet``) and returns a DataFrame.

They use the report's default parameters (window 2019-01-01 to 2019-02-01,
service area '10'); the underlying plan functions take other parameters.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.params import ReportParams
from carestar.plans import charge_analytics as ca
from carestar.plans import charges as ch
from carestar.plans import dimensions as dim
from carestar.plans import encounters as enc
from carestar.plans import graph as gr
from carestar.plans import jobs as jb
from carestar.plans import loading as ld
from carestar.plans import quality as qa
from carestar.plans import reconciliation as rcn
from carestar.plans import report as rep
from carestar.plans import report_releases as rel
from carestar.plans import risk_model as rm
from carestar.plans import transactions as tx
from carestar.plans import visit_analytics as va
from carestar.plans.scope import TAGS
from carestar.plans.transactions import current_charges_between
from carestar.sources.schemas import REPORT_COLUMNS, table_schema
from carestar.sources.sinks import finished, new_run_folder, written_once
from carestar.sources.warehouse import load_warehouse, read_table
from carestar.streaming.arrivals import write_arrivals
from carestar.streaming.charge_stream import ChargePostingStream

DEFAULTS = ReportParams()
PSEUDONYM_SECRET = "carestar.pseudonym.secret"


def _scoped_detail(spark: SparkSession, base: str):
    w = load_warehouse(spark, base)
    scope = rep.window_scope(w, DEFAULTS)
    return w, scope, ch.scoped_charge_detail(
        current_charges_between(w.billing_transaction_fact, *scope.bounds()), w.encounter_fact, w.department_dim, scope
    )


def date_key_bounds(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return dim.date_key_bounds(w.date_dim, DEFAULTS.start, DEFAULTS.end)


def appointment_statuses(spark: SparkSession, base: str) -> DataFrame:
    return dim.appointment_statuses(load_warehouse(spark, base).appointment_profile_dim)


def service_departments(spark: SparkSession, base: str) -> DataFrame:
    return dim.service_departments(load_warehouse(spark, base).department_dim, DEFAULTS.service_area)


def places_of_service(spark: SparkSession, base: str) -> DataFrame:
    return dim.places_of_service(load_warehouse(spark, base).place_of_service_dim)


def current_providers(spark: SparkSession, base: str) -> DataFrame:
    return dim.current_providers(load_warehouse(spark, base).provider_dim)


def current_patients(spark: SparkSession, base: str) -> DataFrame:
    return dim.current_patients(load_warehouse(spark, base).patient_dim)


def charge_detail(spark: SparkSession, base: str) -> DataFrame:
    return _scoped_detail(spark, base)[2].drop(*TAGS)


def ranked_accounts(spark: SparkSession, base: str) -> DataFrame:
    return ch.scoped_ranked_accounts(_scoped_detail(spark, base)[2]).drop(*TAGS)


def _summary(spark: SparkSession, base: str) -> DataFrame:
    """The summary reads the charge detail twice, so the detail is written once."""
    return ch.scoped_charge_summary(written_once(_scoped_detail(spark, base)[2], "charge-detail"))


def charge_summary(spark: SparkSession, base: str) -> DataFrame:
    return _summary(spark, base).drop(*TAGS)


def encounter_charge_counts(spark: SparkSession, base: str) -> DataFrame:
    return ch.scoped_encounter_charge_counts(_summary(spark, base)).drop(*TAGS)


def encounter_charge_category(spark: SparkSession, base: str) -> DataFrame:
    return ch.encounter_charge_category(encounter_charge_counts(spark, base))


def eligible_visits(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return enc.scoped_eligible_visits(w.visit_fact, rep.window_scope(w, DEFAULTS)).drop(*TAGS)


def non_visit_encounters(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    scope = rep.window_scope(w, DEFAULTS)
    return enc.scoped_non_visit_encounters(w.encounter_fact, w.visit_fact, scope).drop(*TAGS)


def visit_closure_measures(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    eligible = enc.scoped_eligible_visits(w.visit_fact, rep.window_scope(w, DEFAULTS)).drop(*TAGS)
    return enc.visit_closure_measures(eligible, dim.appointment_statuses(w.appointment_profile_dim))


def _report_branch(spark: SparkSession, base: str, name: str) -> DataFrame:
    return finished(spark, name, lambda: rep.report_branch(load_warehouse(spark, base), name, DEFAULTS))


def visit_appointments(spark: SparkSession, base: str) -> DataFrame:
    return _report_branch(spark, base, "visit_appointments")


def visit_charges(spark: SparkSession, base: str) -> DataFrame:
    return _report_branch(spark, base, "visit_charges")


def non_visit_appointments(spark: SparkSession, base: str) -> DataFrame:
    return _report_branch(spark, base, "non_visit_appointments")


def non_visit_charges(spark: SparkSession, base: str) -> DataFrame:
    return _report_branch(spark, base, "non_visit_charges")


def encounter_charge_report(spark: SparkSession, base: str) -> DataFrame:
    """The report as a table in a fresh shared folder; nothing else of the run remains."""
    return finished(spark, "encounter-charge-report", lambda: rep.encounter_charge_report(load_warehouse(spark, base), DEFAULTS))


def encounter_charge_report_all_areas(spark: SparkSession, base: str) -> DataFrame:
    return finished(spark, "report-all-areas", lambda: rep.encounter_charge_report_all_areas(load_warehouse(spark, base), DEFAULTS))


def report_row_cap(spark: SparkSession, base: str) -> DataFrame:
    params = ReportParams(row_cap=10_000)
    return finished(spark, "report-row-cap", lambda: rep.encounter_charge_report(load_warehouse(spark, base), params))


def encounter_charge_report_restatement(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return finished(spark, "report-restatement", lambda: rel.encounter_charge_report_restatement(w, DEFAULTS))


def encounter_charge_report_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Where each charge line of the report's window and area went, or why it is not in the report."""
    w = load_warehouse(spark, base)
    return finished(spark, "report-reconciliation", lambda: rcn.encounter_charge_report_reconciliation(w, DEFAULTS))


def encounter_charge_report_deidentified(spark: SparkSession, base: str) -> DataFrame:
    """The report under pseudonyms; their secret is the session's ``carestar.pseudonym.secret``.

    A session without one gets a random secret, which lasts as long as the session.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(PSEUDONYM_SECRET, secret)
    w = load_warehouse(spark, base)
    return finished(
        spark, "report-deidentified", lambda: rel.deidentified(rep.encounter_charge_report(w, DEFAULTS), w.date_dim, secret)
    )


def encounter_charge_report_by_provider_month(spark: SparkSession, base: str) -> DataFrame:
    """Provider productivity from the report's charge rows, over all dates of the facts."""
    w, span = load_warehouse(spark, base), ReportParams(start="20180601", end="20190731")
    return finished(spark, "report-by-provider", lambda: rel.encounter_charge_report_by_provider_month(w, span))


# Transactions and data quality.



def transaction_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return tx.transaction_exact_duplicates(load_warehouse(spark, base).billing_transaction_fact)


def reversal_netted_charges(spark: SparkSession, base: str) -> DataFrame:
    return ca.reversal_netted_charges(load_warehouse(spark, base).billing_transaction_fact)


def late_charge_detection(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return tx.late_charges(w.billing_transaction_fact, w.date_dim, 30)


def referential_orphans(spark: SparkSession, base: str) -> DataFrame:
    return qa.referential_orphans(load_warehouse(spark, base))


def sentinel_key_usage(spark: SparkSession, base: str) -> DataFrame:
    return qa.sentinel_key_usage(load_warehouse(spark, base))


def charges_without_encounter(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return qa.charges_without_encounter(w.billing_transaction_fact, w.encounter_fact)


def visits_without_encounter(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return qa.visits_without_encounter(w.visit_fact, w.encounter_fact)


def duplicate_current_members(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    eligible = enc.scoped_eligible_visits(w.visit_fact, rep.window_scope(w, DEFAULTS)).drop(*TAGS)
    return qa.duplicate_current_members(eligible, w, DEFAULTS.service_area)


def provider_current_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return qa.provider_current_version_conflicts(load_warehouse(spark, base).provider_dim)


def patient_current_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return qa.patient_current_version_conflicts(load_warehouse(spark, base).patient_dim)


def patient_mrn_variants(spark: SparkSession, base: str) -> DataFrame:
    return qa.patient_mrn_variants(load_warehouse(spark, base).patient_dim)


# Charge analytics.

def monthly_charge_totals(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.monthly_charge_totals(w.billing_transaction_fact, w.department_dim, w.date_dim)


def department_charge_summary(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.department_charge_summary(w.billing_transaction_fact, w.department_dim)


def provider_productivity(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.provider_productivity(w.billing_transaction_fact, w.date_dim)


def transaction_type_totals(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.transaction_type_totals(w.billing_transaction_fact, w.date_dim)


def top_procedure_codes_by_department(spark: SparkSession, base: str) -> DataFrame:
    return ca.top_procedure_codes_by_department(load_warehouse(spark, base).billing_transaction_fact, 10)


def procedure_code_totals(spark: SparkSession, base: str) -> DataFrame:
    return ca.procedure_code_totals(load_warehouse(spark, base).billing_transaction_fact)


def location_charge_rollup(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.location_charge_rollup(w.billing_transaction_fact, w.department_dim)


def encounter_charge_span(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.encounter_charge_span(w.billing_transaction_fact, w.date_dim)


def weekly_charge_change(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.weekly_charge_change(w.billing_transaction_fact, w.department_dim, w.date_dim)


def charge_lag_percentiles(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.charge_lag_percentiles(w.billing_transaction_fact, w.date_dim)


def heavy_hitter_procedure_codes(spark: SparkSession, base: str) -> DataFrame:
    return ca.heavy_hitter_procedure_codes(load_warehouse(spark, base).billing_transaction_fact, 0.01)


def charge_amount_outliers(spark: SparkSession, base: str) -> DataFrame:
    return ca.charge_amount_outliers(load_warehouse(spark, base).billing_transaction_fact)


def hb_pb_category_mix(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.hb_pb_category_mix(w.encounter_fact, w.billing_transaction_fact, w.date_dim)


def primary_account_mismatch(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ca.primary_account_mismatch(w.visit_fact, w.billing_transaction_fact, w.billing_account_fact)


# Receivables.


def suspected_duplicate_charges(spark: SparkSession, base: str) -> DataFrame:
    reversals = read_table(spark, base, "billing_reversal_fact")
    return ca.suspected_duplicate_charges(load_warehouse(spark, base).billing_transaction_fact, reversals)


def missing_companion_charges(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return finished(spark, "missing-charges", lambda: ca.missing_companion_charges(w.billing_transaction_fact))


def charge_audit_sample(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return finished(spark, "audit-sample", lambda: ca.charge_audit_sample(w.billing_transaction_fact))


# Visit analytics.

def encounter_closure_lag(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.encounter_closure_lag(w.visit_fact, w.date_dim)


def place_of_service_encounters(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.place_of_service_encounters(w.encounter_fact, w.place_of_service_dim, w.date_dim)


def financial_class_mix(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.financial_class_mix(w.visit_fact, w.appointment_profile_dim, w.date_dim)


def encounter_type_volume(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.encounter_type_volume(w.encounter_fact, w.date_dim)


def app_visit_share(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.app_visit_share(w.visit_fact, w.provider_dim, w.date_dim)


def appointment_status_mix(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.appointment_status_mix(w.visit_fact, w.appointment_profile_dim, w.date_dim)


def no_show_rate_by_provider(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.no_show_rate_by_provider(w.visit_fact, w.appointment_profile_dim)


def open_encounter_backlog(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.open_encounter_backlog(w.visit_fact, w.appointment_profile_dim)


def visits_without_charges(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.visits_without_charges(w.visit_fact, w.appointment_profile_dim, w.billing_transaction_fact)


def patient_visit_history(spark: SparkSession, base: str) -> DataFrame:
    return va.patient_visit_history(load_warehouse(spark, base).encounter_fact)


def frequent_no_show_patients(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.frequent_no_show_patients(w.visit_fact, w.appointment_profile_dim, 3)


def daily_visit_volume_moving_average(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.daily_visit_volume_moving_average(w.visit_fact, w.appointment_profile_dim, w.department_dim, w.date_dim)


def repeat_visits_within_7_days(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.repeat_visits_within_7_days(w.visit_fact, w.appointment_profile_dim, w.date_dim, 7)


def patient_provider_attribution(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.patient_provider_attribution(w.visit_fact, w.appointment_profile_dim)


def charge_capture_lag_by_department(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.charge_capture_lag_by_department(w.visit_fact, w.appointment_profile_dim, w.billing_transaction_fact, w.date_dim)


def provider_shared_patients(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.provider_shared_patients(w.visit_fact, w.appointment_profile_dim, w.date_dim)


def department_visit_forecast(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return finished(spark, "visit-forecast", lambda: va.department_visit_forecast(w.visit_fact, w.appointment_profile_dim, w.date_dim))


# Approximate, graph and model queries.



def distinct_patients_by_department_month(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return va.distinct_patients_by_department_month(w.encounter_fact, w.date_dim)


def account_encounter_components(spark: SparkSession, base: str) -> DataFrame:
    return gr.account_encounter_components(load_warehouse(spark, base).billing_transaction_fact)


def no_show_risk_model(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return rm.no_show_scores(w.visit_fact, w.appointment_profile_dim, w.date_dim)


# Jobs that write: each run gets a fresh folder under spark.checkpoint.dir.

def transaction_latest_version(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    store = tx.CurrentTransactionStore(
        spark, new_run_folder(spark, "current_transactions"), table_schema("billing_transaction_fact")
    )
    lines = w.billing_transaction_fact
    extracted = F.unix_micros(F.col("extracted_at").cast("timestamp"))
    middle = lines.select(F.percentile_approx(extracted, 0.5)).first()[0]
    later = F.coalesce(extracted > F.lit(middle).cast("bigint"), F.lit(False))
    store.upsert(lines.where(~later))
    return store.upsert(lines.where(later))


def charge_posting_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running net charges, kept while the transaction table arrives extract by extract."""
    run = new_run_folder(spark, "charge_posting_stream")
    files = write_arrivals(load_warehouse(spark, base).billing_transaction_fact, f"{run}/arrivals")
    return ChargePostingStream(spark, f"{run}/arrivals", f"{run}/job", files_per_batch=files).run()


def transaction_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    return ld.split_validated_transactions(
        w.billing_transaction_fact, w.date_dim, new_run_folder(spark, "validated_transactions")
    )


def source_load_validation(spark: SparkSession, base: str) -> DataFrame:
    return ld.load_tables(spark, base, new_run_folder(spark, "loaded_tables"))


def incremental_charge_detail_restart(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    run = new_run_folder(spark, "charge_detail_by_day")
    return jb.incremental_charge_detail(w, f"{run}/detail", f"{run}/work", DEFAULTS)


def encounter_charge_report_backfill(spark: SparkSession, base: str) -> DataFrame:
    w = load_warehouse(spark, base)
    run = new_run_folder(spark, "report_backfill")
    out = jb.backfill_report(w, f"{run}/report", f"{run}/work")
    return out.select(F.col("ReportMonth").cast("string"), *REPORT_COLUMNS)
