"""The encounter charge report: four branches stacked into one 51-column result.

=============  ===========================  ==============================
               encounter has a visit row    encounter has no visit row
=============  ===========================  ==============================
Appointments   visit_appointments (A)       non_visit_appointments (C)
Charges        visit_charges (B)            non_visit_charges (D)
=============  ===========================  ==============================

Joins are inner unless stated; a dimension with two matching members
multiplies rows and nothing is deduplicated.  Every branch carries the scope
tags (window, area) as join keys, so the same code builds a one-window
report, an every-area report or a month-by-month backfill in one pass.

Plan shape: the fact joins (charges, visits, encounters) meet on the
encounter key; the fixed dimensions (statuses, departments) and the
provider list are broadcast behind a size check; patients and accounts are
left to Spark, which shuffles them or broadcasts them at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.labels import charge_category, closed_yn, null_as_zero_sum, yes_no
from carestar.operators.relational import bounded_broadcast, conform, first_rows, role
from carestar.params import ENCOUNTER_ID_TYPE_TAG, ReportParams
from carestar.plans.charges import (
    GRAIN,
    scoped_charge_detail,
    scoped_charge_summary,
    scoped_encounter_charge_counts,
)
from carestar.plans.dimensions import (
    appointment_statuses,
    current_patients,
    current_providers,
    resolve_window,
    service_departments_by_area,
)
from carestar.plans.encounters import closure_columns, scoped_eligible_visits, scoped_non_visit_encounters
from carestar.plans.scope import AREA_TAG, TAGS, WINDOW_TAG, DateWindow, Scope, single_scope
from carestar.plans.transactions import current_charges_between
from carestar.sources.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from carestar.sources.sinks import written_once
from carestar.sources.warehouse import Warehouse

APPOINTMENTS = "Appointments"
CHARGES = "Charges"


@dataclass(frozen=True)
class ReportInputs:
    """Lazily built inputs shared by the four branches."""

    summary: DataFrame
    counts: DataFrame
    visits: DataFrame
    non_visits: DataFrame
    encounters: DataFrame
    statuses: DataFrame
    departments: DataFrame
    providers: DataFrame
    patients: DataFrame
    accounts: DataFrame


def report_inputs(w: Warehouse, scope: Scope, charge_lines: DataFrame | None = None) -> ReportInputs:
    """Build the shared inputs; ``charge_lines`` may be pre-staged current charge lines of known encounters."""
    encounters = w.encounter_fact if charge_lines is None else None
    if charge_lines is None:
        charge_lines = current_charges_between(w.billing_transaction_fact, *scope.bounds())
    # The charge detail feeds the summary twice (sums and ranked accounts), and
    # the summary feeds all four branches, each pruning different columns, so the
    # scans, aggregations and their shuffles would run once per consumer.
    # Writing both once keeps that to a single pass; they hold the
    # window's aggregated charges only.
    detail = written_once(scoped_charge_detail(charge_lines, encounters, w.department_dim, scope), "charge-detail")
    summary = written_once(scoped_charge_summary(detail), "charge-summary")
    return ReportInputs(
        summary=summary,
        counts=scoped_encounter_charge_counts(summary),
        visits=scoped_eligible_visits(w.visit_fact, scope),
        non_visits=scoped_non_visit_encounters(w.encounter_fact, w.visit_fact, scope),
        encounters=w.encounter_fact.select(
            F.col("encounter_key").alias("e_enc"), F.col("patient_class").alias("PatientClass")
        ),
        statuses=bounded_broadcast(appointment_statuses(w.appointment_profile_dim)),
        departments=bounded_broadcast(
            service_departments_by_area(w.department_dim, scope.area_array(w.department_dim))
        ),
        providers=bounded_broadcast(current_providers(w.provider_dim)),
        patients=current_patients(w.patient_dim).select(
            F.col("DurableKey").alias("pat_key"), "PrimaryMrn"
        ),
        accounts=w.billing_account_fact.where(F.col("billing_account_key") > 0).select(
            "billing_account_key", "account_epic_id"
        ),
    )


# Role projections of the role-playing dimensions.

def _provider_role(inp: ReportInputs, prefix: str, name: str, kind: str, specialty: str) -> DataFrame:
    return role(
        inp.providers,
        {
            f"{prefix}_pdk": "ProviderDurableKey",
            name: "Provider",
            kind: "ProviderType",
            specialty: "PrimarySpecialty",
            f"{prefix}_app": "APPFlag",
        },
    )


def _appt_provider(inp: ReportInputs) -> DataFrame:
    return _provider_role(inp, "ap", "AppointmentProvider", "ApptProviderType", "ApptProviderPrimarySpecialty")


def _service_provider(inp: ReportInputs) -> DataFrame:
    return _provider_role(
        inp, "sp", "ChargeServiceProvider", "ChargeServiceProviderType", "ChargeServiceProviderPrimarySpecialty"
    )


def _billing_provider(inp: ReportInputs) -> DataFrame:
    return _provider_role(
        inp, "bp", "ChargeBillingProvider", "ChargeBillingProviderType", "ChargeBillingProviderPrimarySpecialty"
    )


def _appt_department(inp: ReportInputs) -> DataFrame:
    return role(
        inp.departments,
        {
            "ad_key": "ServiceDepartmentKey",
            "ServiceDepartment": "ServiceDepartment",
            "ServiceDepartmentId": "ServiceDepartmentId",
            "Location": "Location",
            "LocationEpicId": "LocationEpicId",
            "ad_area": AREA_TAG,
        },
    )


def _charge_department(inp: ReportInputs) -> DataFrame:
    return role(
        inp.departments,
        {
            "cd_key": "ServiceDepartmentKey",
            "ChargeServiceDepartment": "ServiceDepartment",
            "ChargeServiceDepartmentId": "ServiceDepartmentId",
            "ChargeLocation": "Location",
            "ChargeLocationEpicId": "LocationEpicId",
            "cd_area": AREA_TAG,
        },
    )


def _statuses(inp: ReportInputs) -> DataFrame:
    return role(
        inp.statuses,
        {
            "a_profile": "AppointmentProfileKey",
            "WH_AppointmentStatus": "AppointmentStatus",
            "WH_EncounterCount": "WH_EncounterCount",
            "WH_StatusGroupingNumber": "WH_StatusGroupingNumber",
            "WH_AppointmentStatusWithSort": "WH_AppointmentStatusWithSort",
        },
    )


def _counts(inp: ReportInputs) -> DataFrame:
    return role(
        inp.counts,
        {
            "k_win": WINDOW_TAG,
            "k_area": AREA_TAG,
            "k_enc": "EncounterKey",
            "EncPBChargeCount": "EncPBChargeCount",
            "EncHBChargeCount": "EncHBChargeCount",
        },
    )


def _visits(inp: ReportInputs) -> DataFrame:
    return role(
        inp.visits,
        {
            "v_win": WINDOW_TAG,
            "v_enc": "encounter_key",
            "v_csn": "encounter_epic_csn",
            "v_id_type": "id_type",
            "v_date": "appointment_date_key",
            "v_time": "appointment_time_of_day_key",
            "v_profile": "appointment_profile_key",
            "v_patient": "patient_durable_key",
            "v_provider": "primary_visit_provider_durable_key",
            "v_dept": "department_key",
            "encounter_type": "encounter_type",
            "v_visit_type": "visit_type",
            "v_financial_class": "financial_class",
            "v_hospital_account": "hospital_account_epic_id",
            "v_professional_account": "primary_professional_account_epic_id",
            "v_complete": "complete",
            "closed": "closed",
            "v_closed_date": "closed_date_key",
            "v_count": "count",
        },
    )


def _non_visits(inp: ReportInputs) -> DataFrame:
    return role(
        inp.non_visits,
        {
            "n_win": WINDOW_TAG,
            "n_enc": "encounter_key",
            "n_csn": "encounter_epic_csn",
            "n_id_type": "id_type",
            "n_date": "date_key",
            "n_patient": "patient_durable_key",
            "n_provider": "provider_durable_key",
            "n_dept": "department_key",
            "PatientClass": "patient_class",
            "n_type": "type",
            "n_visit_type": "visit_type",
            "n_count": "count",
        },
    )


def _appointment_type(id_type: str) -> Column:
    return F.replace(F.col(id_type), F.lit(ENCOUNTER_ID_TYPE_TAG), F.lit(""))


def _join_counts(rows: DataFrame, inp: ReportInputs, enc: str) -> DataFrame:
    k = _counts(inp)
    cond = (
        (F.col(enc) == F.col("k_enc"))
        & (F.col(WINDOW_TAG) == F.col("k_win"))
        & (F.col(AREA_TAG) == F.col("k_area"))
    )
    return rows.join(k, cond, "left")


def _tag(rows: DataFrame, win: str, area: str) -> DataFrame:
    return rows.withColumnRenamed(win, WINDOW_TAG).withColumnRenamed(area, AREA_TAG)


def _scoped_visit_appointments(inp: ReportInputs) -> DataFrame:
    v = _visits(inp)
    rows = (
        v.join(inp.encounters, F.col("v_enc") == F.col("e_enc"))
        .join(_appt_provider(inp), F.col("v_provider") == F.col("ap_pdk"))
        .join(_appt_department(inp), F.col("v_dept") == F.col("ad_key"))
        .join(_statuses(inp), F.col("v_profile") == F.col("a_profile"))
        .join(inp.patients, F.col("v_patient") == F.col("pat_key"))
    )
    rows = _join_counts(_tag(rows, "v_win", "ad_area"), inp, "v_enc")
    closure = closure_columns(F.col("WH_EncounterCount"))
    category = F.when(
        F.col("WH_EncounterCount").isNotNull(),
        charge_category(F.col("EncHBChargeCount"), F.col("EncPBChargeCount")),
    )
    return conform(
        rows,
        REPORT_SCHEMA,
        {
            "RecordType": F.lit(APPOINTMENTS),
            "AppointmentType": _appointment_type("v_id_type"),
            "EncounterEpicCsn": F.col("v_csn"),
            "ProvidersForOrSearch": F.col("AppointmentProvider"),
            "APPServiceYN": yes_no(F.col("ap_app")),
            "VisitType": F.col("v_visit_type"),
            "EncounterType": F.col("encounter_type"),
            "VisitFinancialClass": F.col("v_financial_class"),
            "EncounterOrServiceDateKey": F.col("v_date"),
            "AppointmentTimeHMM": F.col("v_time"),
            "HospitalAccountEpicId": F.col("v_hospital_account"),
            "PrimaryProfessionalAccountEpicId": F.col("v_professional_account"),
            "CompleteFlag": F.col("v_complete"),
            "ClosedDateKey": F.col("v_closed_date"),
            "AppointmentCount": F.col("v_count"),
            "EncounterCSNAssociatedChargesCategory": category,
            **closure,
        },
        keep=TAGS,
    )


def _with_category(rows: DataFrame) -> DataFrame:
    """Add the branch's own per-encounter category."""
    per_encounter = Window.partitionBy("EncounterKey", *TAGS)
    return rows.withColumn(
        "_category",
        charge_category(F.sum("HBChargeCount").over(per_encounter), F.sum("PBChargeCount").over(per_encounter)),
    )


def _with_patient_and_accounts(rows: DataFrame, inp: ReportInputs) -> DataFrame:
    """Add the patient and the optional account ids, while the rows that these joins shuffle are still narrow."""
    rows = rows.join(inp.patients, F.col("PatientDurableKey") == F.col("pat_key"))
    hb = role(inp.accounts, {"hb_key": "billing_account_key", "HospitalAccountEpicId": "account_epic_id"})
    pb = role(
        inp.accounts, {"pb_key": "billing_account_key", "PrimaryProfessionalAccountEpicId": "account_epic_id"}
    )
    return rows.join(hb, _account(F.col("HBBillingAccountKey")) == F.col("hb_key"), "left").join(
        pb, _account(F.col("PBBillingAccountKey")) == F.col("pb_key"), "left"
    )


def _account(key: Column) -> Column:
    """``key``, or a negative number that names no account where a row has none, so that such rows don't share one key."""
    return F.when(key > 0, key).otherwise(-1 - F.pmod(F.xxhash64(*GRAIN), F.lit(1 << 62)))


def _charge_values() -> dict[str, Column]:
    return {
        "RecordType": F.lit(CHARGES),
        "ProvidersForOrSearch": F.concat(
            F.col("AppointmentProvider"),
            F.lit("; "),
            F.col("ChargeServiceProvider"),
            F.lit("; "),
            F.col("ChargeBillingProvider"),
        ),
        "APPServiceYN": yes_no(F.col("ap_app") + F.col("sp_app") + F.col("bp_app")),
        "EncounterOrServiceDateKey": F.col("ServiceDateKey"),
        "TotalChargeAmount": null_as_zero_sum(F.col("PBChargeAmount"), F.col("HBChargeAmount")),
        "EncounterCSNAssociatedChargesCategory": F.col("_category"),
        "AppointmentCount": F.lit(0),
        "WH_EncounterCount": F.lit(0),
        "WH_Closeable_Encounters": F.lit(0),
        "WH_OpenEncounters": F.lit(0),
    }


def _with_charge_roles(rows: DataFrame, inp: ReportInputs, appt_provider: str, appt_dept: str) -> DataFrame:
    return (
        rows.join(_service_provider(inp), F.col("ServiceProviderDurableKey") == F.col("sp_pdk"))
        .join(_billing_provider(inp), F.col("BillingProviderDurableKey") == F.col("bp_pdk"))
        .join(_appt_provider(inp), F.col(appt_provider) == F.col("ap_pdk"))
        .join(
            _charge_department(inp),
            (F.col("ServiceDepartmentKey") == F.col("cd_key")) & (F.col(AREA_TAG) == F.col("cd_area")),
        )
        .join(
            _appt_department(inp),
            (F.col(appt_dept) == F.col("ad_key")) & (F.col(AREA_TAG) == F.col("ad_area")),
        )
    )


def _visit_charge_rows(inp: ReportInputs) -> DataFrame:
    c = _with_patient_and_accounts(inp.summary.where(F.col("EncounterKey") > 0), inp)
    v = _visits(inp).join(inp.encounters, F.col("v_enc") == F.col("e_enc"))
    rows = c.join(v, (F.col("EncounterKey") == F.col("v_enc")) & (F.col(WINDOW_TAG) == F.col("v_win"))).join(
        _statuses(inp), F.col("v_profile") == F.col("a_profile")
    )
    return _with_category(_with_charge_roles(rows, inp, "v_provider", "v_dept"))


def _scoped_visit_charges(inp: ReportInputs) -> DataFrame:
    rows = _visit_charge_rows(inp)
    values = _charge_values()
    values.update(
        {
            "AppointmentType": _appointment_type("v_id_type"),
            "EncounterEpicCsn": F.col("v_csn"),
            "EncounterType": F.col("encounter_type"),
            "VisitType": F.col("v_visit_type"),
            "VisitFinancialClass": F.col("v_financial_class"),
            "AppointmentTimeHMM": F.col("v_time"),
            "CompleteFlag": F.col("v_complete"),
            "EncounterClosedYN": closed_yn(F.col("closed")),
            "ClosedDateKey": F.col("v_closed_date"),
        }
    )
    return conform(rows, REPORT_SCHEMA, values, keep=TAGS)


def _scoped_non_visit_appointments(inp: ReportInputs) -> DataFrame:
    n = _non_visits(inp)
    rows = (
        n.join(_appt_provider(inp), F.col("n_provider") == F.col("ap_pdk"))
        .join(_appt_department(inp), F.col("n_dept") == F.col("ad_key"))
        .join(inp.patients, F.col("n_patient") == F.col("pat_key"))
    )
    rows = _join_counts(_tag(rows, "n_win", "ad_area"), inp, "n_enc")
    return conform(
        rows,
        REPORT_SCHEMA,
        {
            "RecordType": F.lit(APPOINTMENTS),
            "AppointmentType": _appointment_type("n_id_type"),
            "EncounterEpicCsn": F.col("n_csn"),
            "ProvidersForOrSearch": F.col("AppointmentProvider"),
            "APPServiceYN": yes_no(F.col("ap_app")),
            "EncounterType": F.col("n_type"),
            "VisitType": F.col("n_visit_type"),
            "EncounterOrServiceDateKey": F.col("n_date"),
            "AppointmentCount": F.col("n_count"),
            "EncounterCSNAssociatedChargesCategory": charge_category(
                F.col("EncHBChargeCount"), F.col("EncPBChargeCount")
            ),
            "WH_EncounterCount": F.lit(1),
            "WH_Closeable_Encounters": F.lit(0),
            "WH_OpenEncounters": F.lit(0),
        },
        keep=TAGS,
    )


def _non_visit_charge_rows(inp: ReportInputs) -> DataFrame:
    c = _with_patient_and_accounts(inp.summary, inp)
    n = _non_visits(inp)
    rows = c.join(n, (F.col("EncounterKey") == F.col("n_enc")) & (F.col(WINDOW_TAG) == F.col("n_win")))
    return _with_category(_with_charge_roles(rows, inp, "n_provider", "n_dept"))


def charge_rows_per_grain(inp: ReportInputs) -> DataFrame:
    """How many Charges rows the report has for each charge grain, as ``ReportRows``; grains without rows are left out."""
    both = _visit_charge_rows(inp).select(*GRAIN).unionByName(_non_visit_charge_rows(inp).select(*GRAIN))
    return both.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("ReportRows"))


def _scoped_non_visit_charges(inp: ReportInputs) -> DataFrame:
    rows = _non_visit_charge_rows(inp)
    values = _charge_values()
    values.update(
        {
            "AppointmentType": _appointment_type("n_id_type"),
            "EncounterEpicCsn": F.col("n_csn"),
            "EncounterType": F.col("n_type"),
            "VisitType": F.col("n_visit_type"),
            "AppointmentTimeHMM": F.lit(0),
        }
    )
    return conform(rows, REPORT_SCHEMA, values, keep=TAGS)


BRANCHES = {
    "visit_appointments": _scoped_visit_appointments,
    "visit_charges": _scoped_visit_charges,
    "non_visit_appointments": _scoped_non_visit_appointments,
    "non_visit_charges": _scoped_non_visit_charges,
}


def total_order() -> list[Column]:
    """Ascending on the 51 report columns in their listed order, NULLs first."""
    return [F.asc_nulls_first(c) for c in REPORT_COLUMNS]


def scoped_report(
    w: Warehouse,
    scope: Scope,
    branches: tuple[str, ...] = tuple(BRANCHES),
    row_cap: int | None = None,
    charge_lines: DataFrame | None = None,
) -> DataFrame:
    """Bag union of the chosen branches, with the scope tags in front.

    With ``row_cap`` each branch keeps its first ``row_cap`` rows in the total
    order.
    """
    inp = report_inputs(w, scope, charge_lines)
    parts = []
    for name in branches:
        rows = BRANCHES[name](inp)
        if row_cap is not None:
            rows = first_rows(rows, total_order(), row_cap)
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts)


def window_scope(w: Warehouse, params: ReportParams) -> Scope:
    lo, hi = resolve_window(w.date_dim, params.start, params.end)
    return single_scope(lo, hi, params.service_area)


def report_branch(w: Warehouse, name: str, params: ReportParams = ReportParams()) -> DataFrame:
    """One report branch for a window and service area, in the 51 report columns."""
    return scoped_report(w, window_scope(w, params), (name,), params.row_cap).drop(*TAGS)


def encounter_charge_report(w: Warehouse, params: ReportParams = ReportParams()) -> DataFrame:
    """The full report for a window and service area: all four branches, 51 columns, no order."""
    return scoped_report(w, window_scope(w, params), row_cap=params.row_cap).drop(*TAGS)


def encounter_charge_report_all_areas(w: Warehouse, params: ReportParams = ReportParams()) -> DataFrame:
    """The report for every non-NULL service area at once, ``ServiceAreaEpicId`` first.

    One pass over the facts: each charge is tagged with its department's area,
    and sentinel departments join every area's rows.
    """
    lo, hi = resolve_window(w.date_dim, params.start, params.end)
    scope = Scope(windows=(DateWindow("window", lo, hi),), areas=None)
    rows = scoped_report(w, scope)
    return rows.select(F.col(AREA_TAG).alias("ServiceAreaEpicId"), *REPORT_COLUMNS)


def month_labels(first_month: str, last_month: str) -> list[str]:
    """``yyyy-MM`` labels from ``first_month`` to ``last_month`` inclusive."""
    y, m = (int(x) for x in first_month.split("-"))
    ly, lm = (int(x) for x in last_month.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _next_month(label: str) -> str:
    y, m = (int(x) for x in label.split("-"))
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}"


def monthly_windows(date_dim: DataFrame, months: list[str]) -> tuple[DateWindow, ...]:
    """Each month's window, first day to first day of the next month, both inclusive.

    Bounds are resolved through date_dim like a single report's window; a
    month whose bound date is missing gets a NULL bound and no rows.
    """
    firsts = sorted({f"{m.replace('-', '')}01" for m in months} | {f"{_next_month(m).replace('-', '')}01" for m in months})
    rows = (
        date_dim.where(F.col("date_value").isin(*[F.to_date(F.lit(d), "yyyyMMdd") for d in firsts]))
        .groupBy(F.date_format("date_value", "yyyyMMdd").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("date_key").alias("k"))
        .collect()
    )
    keys = {}
    for r in rows:
        if r["n"] > 1:
            raise ValueError(f"date {r['d']} matches {r['n']} date_dim rows")
        keys[r["d"]] = r["k"]
    return tuple(
        DateWindow(m, keys.get(f"{m.replace('-', '')}01"), keys.get(f"{_next_month(m).replace('-', '')}01"))
        for m in months
    )


def encounter_charge_report_by_month(
    w: Warehouse,
    first_month: str = "2018-07",
    last_month: str = "2019-06",
    service_area: str = "10",
    months: list[str] | None = None,
    charge_lines: DataFrame | None = None,
) -> DataFrame:
    """The report for each calendar month, ``ReportMonth`` first, in one pass.

    A row dated the first of a month belongs to two windows and appears in both.
    ``months`` (``yyyy-MM`` labels) overrides the first/last range.
    """
    if months is None:
        months = month_labels(first_month, last_month)
    scope = Scope(windows=monthly_windows(w.date_dim, months), areas=(service_area,))
    rows = scoped_report(w, scope, charge_lines=charge_lines)
    return rows.select(F.col(WINDOW_TAG).alias("ReportMonth"), *REPORT_COLUMNS)
