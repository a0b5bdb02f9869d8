"""The report against the ledger, line by line."""

from decimal import Decimal

from builders import base_tables, build, charge
from pyspark.sql import functions as F

from carestar import queries as Q
from carestar.plans.reconciliation import encounter_charge_report_reconciliation


def _line(key: int, **over) -> dict:
    return charge(over.pop("system", "Professional"), 11, "X", "10", 1, billing_transaction_key=key, **over)


def test_each_line_names_its_first_obstacle(spark):
    tables = base_tables()
    encounter = tables["encounter_fact"][0]
    tables["encounter_fact"] += [
        encounter | {"encounter_key": 2, "visit_type": "FINANCIAL NAVIGATOR"},
        encounter | {"encounter_key": 3, "provider_durable_key": 999},
        encounter | {"encounter_key": 4, "department_key": 999},
        encounter | {"encounter_key": 5},
    ]
    tables["patient_dim"].append({"patient_key": 2, "durable_key": 8, "primary_mrn": "0002", "is_current": 1})
    tables["patient_dim"].append({"patient_key": 3, "durable_key": 8, "primary_mrn": "0003", "is_current": 1})
    tables["billing_transaction_fact"] = [
        _line(1),
        _line(2, system="Hospital", encounter_key=5) | {"amount": Decimal(0)},
        _line(3, patient_durable_key=8),
        _line(4, encounter_key=-1),
        _line(5, encounter_key=77, service_provider_durable_key=999),
        _line(6, encounter_key=2, patient_durable_key=999),
        _line(7, billing_provider_durable_key=None, service_department_key=999),
        _line(8, encounter_key=3),
        _line(9, service_department_key=999, patient_durable_key=999),
        _line(10, encounter_key=4),
        _line(11, patient_durable_key=999, system="Other"),
        _line(12, system="Other"),
        _line(13, system=None),
        _line(14, service_date_key=20190301),
        _line(15, department_key=-1),
        _line(16, transaction_type="Payment"),
    ]
    found = encounter_charge_report_reconciliation(build(spark, tables)).orderBy("billing_transaction_key").collect()
    assert [(r.billing_transaction_key, r.Outcome, r.ReportRows) for r in found] == [
        (1, "reported", 1),
        (2, "reported", 1),
        (3, "reported", 2),
        (4, "no encounter", 0),
        (5, "no encounter", 0),
        (6, "not reportable", 0),
        (7, "no provider", 0),
        (8, "no provider", 0),
        (9, "no department", 0),
        (10, "no department", 0),
        (11, "no patient", 0),
        (12, "other system", 0),
        (13, "other system", 0),
    ]


def test_no_lines(spark):
    assert encounter_charge_report_reconciliation(build(spark, base_tables())).isEmpty()


def test_lines_add_up_to_the_report(spark, data_root):
    base = str(data_root / "odd")
    lines = Q.encounter_charge_report_reconciliation(spark, base)
    total = lines.agg(F.sum(F.col("amount") * F.col("ReportRows"))).first()[0]
    report = Q.encounter_charge_report(spark, base).where("RecordType = 'Charges'")
    assert total == report.agg(F.sum("TotalChargeAmount")).first()[0] != 0
    assert lines.where("(Outcome = 'reported') <> (ReportRows > 0)").isEmpty()
