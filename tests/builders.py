"""Small hand-built warehouses for golden and edge-case tests.

All people, departments, codes and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from carestar.sources.schemas import TABLES, table_schema
from carestar.sources.warehouse import Warehouse, warehouse_from_frames

DAY = 20190115
T0 = dt.datetime(2019, 1, 20, 8, 0, 0)


def calendar() -> list[dict]:
    rows = []
    d = dt.date(2018, 12, 1)
    while d <= dt.date(2019, 3, 31):
        rows.append({"date_key": int(d.strftime("%Y%m%d")), "date_value": d, "day_of_week": d.strftime("%A"),
                     "year_month": d.strftime("%Y-%m"), "is_weekend": int(d.weekday() >= 5)})
        d += dt.timedelta(days=1)
    rows.append({"date_key": -1, "date_value": None, "day_of_week": "*Unknown", "year_month": None, "is_weekend": 0})
    return rows


def base_tables() -> dict[str, list[dict]]:
    """One patient, two providers, one department in area '10', one encounter with a visit."""
    return {
        "date_dim": calendar(),
        "appointment_profile_dim": [
            {"appointment_profile_key": 1, "appointment_status": "Completed"},
            {"appointment_profile_key": 2, "appointment_status": "Canceled"},
            {"appointment_profile_key": 3, "appointment_status": "No Show"},
        ],
        "department_dim": [
            {"department_key": 10, "department_epic_id": "D10", "department_name": "Clinic A", "id_type": "EpicDepartmentId",
             "service_area_epic_id": "10", "location_epic_id": "L1", "location_name": "Campus"},
            {"department_key": -1, "department_epic_id": None, "department_name": "*Unspecified", "id_type": None,
             "service_area_epic_id": None, "location_epic_id": None, "location_name": "*Unspecified"},
        ],
        "place_of_service_dim": [
            {"place_of_service_key": 5, "place_of_service_epic_id": "P5", "name": "Main", "type": "Clinic",
             "id_type": "EpicFacilityProfileId"},
        ],
        "provider_dim": [
            {"provider_key": 100, "durable_key": 100, "provider_epic_id": "E100", "name": "Doe, Ann", "type": "Physician",
             "npi": "1", "primary_specialty": "FM", "id_type": "EpicProviderId", "is_current": 1},
            {"provider_key": 200, "durable_key": 200, "provider_epic_id": "E200", "name": "Roe, Ben",
             "type": "Nurse Practitioner", "npi": "2", "primary_specialty": "FM", "id_type": "EpicProviderId", "is_current": 1},
        ],
        "patient_dim": [{"patient_key": 1, "durable_key": 7, "primary_mrn": "0001", "is_current": 1}],
        "encounter_fact": [
            {"encounter_key": 1, "encounter_epic_csn": 901, "id_type": "EpicEncounterCsnId:Office", "date_key": DAY,
             "patient_durable_key": 7, "provider_durable_key": 100, "department_key": 10, "place_of_service_key": 5,
             "patient_class": "Outpatient", "type": "Office Visit", "visit_type": "NEW", "count": 1},
        ],
        "visit_fact": [
            {"encounter_key": 1, "encounter_epic_csn": 901, "id_type": "EpicEncounterCsnId:Office",
             "appointment_date_key": DAY, "appointment_time_of_day_key": 930, "appointment_profile_key": 1,
             "patient_durable_key": 7, "primary_visit_provider_durable_key": 100, "department_key": 10,
             "encounter_type": "Office Visit", "visit_type": "NEW", "financial_class": "Commercial",
             "hospital_account_epic_id": "H21", "primary_professional_account_epic_id": "P11", "complete": 1,
             "closed": 1, "closed_date_key": DAY, "count": 1},
        ],
        "billing_account_fact": [
            {"billing_account_key": k, "account_epic_id": f"A{k}", "patient_durable_key": 7} for k in (11, 12, 21)
        ],
        "billing_transaction_fact": [],
    }


_serial = [0]


def charge(system: str, account, code, amount: str, qty, **over) -> dict:
    """A charge line on encounter 1 for the base tables' grain."""
    _serial[0] += 1
    row = {
        "billing_transaction_key": _serial[0], "transaction_type": "Charge", "encounter_key": 1,
        "service_date_key": DAY, "post_date_key": DAY, "patient_durable_key": 7,
        "service_provider_durable_key": 100, "billing_provider_durable_key": 200, "department_key": 10,
        "service_department_key": 10, "billing_system_type": system, "billing_account_key": account,
        "billing_procedure_code": code, "amount": Decimal(amount), "billing_procedure_quantity": qty,
        "posted_at": T0, "extracted_at": T0,
    }
    row.update(over)
    return row


def build(spark: SparkSession, tables: dict[str, list[dict]]) -> Warehouse:
    frames = {}
    for name in TABLES:
        schema = table_schema(name)
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return warehouse_from_frames(frames)
