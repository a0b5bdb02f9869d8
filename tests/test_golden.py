"""Hand-worked cases for charge detail, account ranking, the summary and the report branches."""

from __future__ import annotations

from decimal import Decimal

import pytest

import builders as B
from carestar.params import ReportParams
from carestar.plans import charges as ch
from carestar.plans import report as rep
from carestar.plans.scope import TAGS
from carestar.plans.transactions import current_charges

PARAMS = ReportParams(start="20190101", end="20190201")


def summary_of(w):
    scope = rep.window_scope(w, PARAMS)
    detail = ch.scoped_charge_detail(current_charges(w.billing_transaction_fact), w.encounter_fact, w.department_dim, scope)
    return detail.drop(*TAGS), ch.scoped_charge_summary(detail).drop(*TAGS)


def golden_lines():
    return [
        B.charge("Professional", 11, "A", "100.00", 1),
        B.charge("Professional", 11, "B", "40.00", 1),
        B.charge("Professional", 12, "A", "120.00", 1),
        B.charge("Professional", 12, "C", "30.00", 1),
        B.charge("Professional", 12, "C", "-30.00", -1),
        B.charge("Hospital", 21, "D", "0.00", 1),
    ]


def test_golden_grain(spark):
    t = B.base_tables()
    t["billing_transaction_fact"] = golden_lines()
    w = B.build(spark, t)
    detail, summary = summary_of(w)
    assert detail.count() == 5
    (row,) = summary.collect()
    assert row.PBBillingAccountKey == 11  # 140 beats 120
    assert row.PBChargeAmount == Decimal("260.00")
    assert row.PBProcedureQuantity == 3
    assert row.PBChargeCount == 5  # a charge and its reversal count twice
    assert row.PBBillingCodes == "A, A, B"  # C nets to quantity 0 and is left out
    assert (row.HBBillingAccountKey, row.HBChargeAmount, row.HBProcedureQuantity, row.HBChargeCount) == (
        21, Decimal("0.00"), 1, 0)
    assert row.HBBillingCodes == "D"
    (b,) = rep.report_branch(w, "visit_charges", PARAMS).collect()
    assert b.TotalChargeAmount == Decimal("260.00")
    assert b.EncounterCSNAssociatedChargesCategory == "1 - PB Only"
    assert b.PrimaryProfessionalAccountEpicId == "A11" and b.HospitalAccountEpicId == "A21"
    assert b.ProvidersForOrSearch == "Doe, Ann [E100] - Physician; Doe, Ann [E100] - Physician; Roe, Ben [E200] - Nurse Practitioner"
    assert b.APPServiceYN == "Y"
    assert (b.AppointmentCount, b.WH_EncounterCount, b.WH_Closeable_Encounters, b.WH_OpenEncounters) == (0, 0, 0, 0)


def test_equal_totals_pick_lower_account(spark):
    t = B.base_tables()
    t["billing_transaction_fact"] = [B.charge("Professional", 12, "A", "50.00", 1), B.charge("Professional", 11, "B", "50.00", 1)]
    _, summary = summary_of(B.build(spark, t))
    assert summary.first().PBBillingAccountKey == 11


def test_null_grain_column_blanks_accounts_and_codes(spark):
    t = B.base_tables()
    t["billing_transaction_fact"] = [B.charge("Professional", 11, "A", "10.00", 1, billing_provider_durable_key=None)]
    w = B.build(spark, t)
    _, summary = summary_of(w)
    row = summary.first()
    assert row.PBChargeAmount == Decimal("10.00")
    assert row.PBBillingAccountKey is None and row.PBBillingCodes is None
    assert rep.report_branch(w, "visit_charges", PARAMS).count() == 0


def test_zero_quantity_codes_give_null_list_and_codes_stay_unescaped(spark):
    t = B.base_tables()
    t["billing_transaction_fact"] = [
        B.charge("Professional", 11, "A&B", "10.00", 0),
        B.charge("Hospital", 21, "X<Y", "5.00", 2),
    ]
    _, summary = summary_of(B.build(spark, t))
    row = summary.first()
    assert row.PBBillingCodes is None
    assert row.HBBillingCodes == "X<Y"


def test_third_billing_system_only(spark):
    t = B.base_tables()
    t["billing_transaction_fact"] = [B.charge("Home Health", 11, "A", "10.00", 1)]
    w = B.build(spark, t)
    (b,) = rep.report_branch(w, "visit_charges", PARAMS).collect()
    assert b.PBChargeAmount is None and b.HBChargeAmount is None
    assert b.TotalChargeAmount == Decimal("0.00")
    assert b.EncounterCSNAssociatedChargesCategory == "0 - Neither HB nor PB"


def test_window_end_is_inclusive_and_missing_date_empties_report(spark):
    t = B.base_tables()
    t["visit_fact"][0]["appointment_date_key"] = 20190201
    t["encounter_fact"][0]["date_key"] = 20190201
    w = B.build(spark, t)
    assert rep.encounter_charge_report(w, PARAMS).count() == 1
    t["visit_fact"][0]["appointment_date_key"] = 20190202
    assert rep.encounter_charge_report(B.build(spark, t), PARAMS).count() == 0
    assert rep.encounter_charge_report(w, ReportParams(start="20170101", end="20190201")).count() == 0


def test_latest_extract_wins(spark):
    t = B.base_tables()
    first = B.charge("Professional", 11, "A", "10.00", 1)
    corrected = dict(first, amount=Decimal("25.00"), extracted_at=B.T0.replace(day=21))
    t["billing_transaction_fact"] = [first, dict(first), corrected]
    _, summary = summary_of(B.build(spark, t))
    assert summary.first().PBChargeAmount == Decimal("25.00")


def test_sentinel_department_that_is_also_regular_doubles_rows(spark):
    t = B.base_tables()
    t["department_dim"].append(
        {"department_key": 0, "department_epic_id": "D0", "department_name": "Deleted", "id_type": "EpicDepartmentId",
         "service_area_epic_id": "10", "location_epic_id": "L1", "location_name": "Campus"})
    t["visit_fact"][0]["department_key"] = 0
    rows = rep.report_branch(B.build(spark, t), "visit_appointments", PARAMS).collect()
    assert sorted(r.ServiceDepartment for r in rows) == ["Deleted", "Deleted [D0]"]


def test_no_show_with_open_visit_has_null_category_and_counts(spark):
    t = B.base_tables()
    t["visit_fact"][0].update(appointment_profile_key=3, closed=0)
    (a,) = rep.report_branch(B.build(spark, t), "visit_appointments", PARAMS).collect()
    assert a.EncounterCSNAssociatedChargesCategory is None
    assert a.WH_EncounterCount is None and a.WH_Closeable_Encounters is None and a.WH_OpenEncounters is None
    assert a.EncounterClosedYN == "N"


def test_canceled_visit_is_in_no_branch(spark):
    t = B.base_tables()
    t["visit_fact"][0]["appointment_profile_key"] = 2
    t["billing_transaction_fact"] = golden_lines()
    assert rep.encounter_charge_report(B.build(spark, t), PARAMS).count() == 0


def test_encounter_without_visit_gives_c_and_d_rows(spark):
    t = B.base_tables()
    t["visit_fact"] = []
    t["billing_transaction_fact"] = [B.charge("Professional", 11, "A", "10.00", 1)]
    w = B.build(spark, t)
    (c,) = rep.report_branch(w, "non_visit_appointments", PARAMS).collect()
    (d,) = rep.report_branch(w, "non_visit_charges", PARAMS).collect()
    assert (c.WH_EncounterCount, c.AppointmentTimeHMM, c.AppointmentCount) == (1, None, 1)
    assert (d.WH_EncounterCount, d.AppointmentTimeHMM, d.AppointmentCount) == (0, 0, 0)
    assert c.EncounterCSNAssociatedChargesCategory == "1 - PB Only"
    assert c.AppointmentType == "Office"


@pytest.mark.parametrize("account", [-1])
def test_sentinel_primary_account_keeps_row_with_null_id(spark, account):
    t = B.base_tables()
    t["billing_transaction_fact"] = [B.charge("Professional", account, "A", "10.00", 1)]
    (b,) = rep.report_branch(B.build(spark, t), "visit_charges", PARAMS).collect()
    assert b.PrimaryProfessionalAccountEpicId is None
