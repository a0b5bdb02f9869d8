"""Versions of the report, pseudonyms, and what a run leaves behind."""

import datetime as dt

from builders import base_tables, build, charge
from pyspark.sql import functions as F

from carestar.plans.report import encounter_charge_report
from carestar.plans.report_releases import IDENTIFIERS, deidentified, encounter_charge_report_restatement
from carestar.sources.sinks import _fs, finished, shared_folder, written_once

LATER = dt.datetime(2019, 3, 1)


def _line(key: int, day: int, amount: str, **over) -> dict:
    return charge("Professional", 11, "X", amount, 1, billing_transaction_key=key, service_date_key=day, **over)


def test_only_changed_charges_are_restated(spark):
    first = [_line(1, 20190110, "10"), _line(2, 20190111, "20"), _line(3, 20190112, "30"), _line(4, 20190113, "40")]
    later = [
        first[0] | {"extracted_at": LATER},  # an exact copy changes nothing
        _line(2, 20190111, "25", extracted_at=LATER),
        _line(3, 20190112, "30", extracted_at=LATER, transaction_type="Payment"),
        _line(5, 20190114, "5", extracted_at=LATER),
    ]
    w = build(spark, base_tables() | {"billing_transaction_fact": first + later})
    found = encounter_charge_report_restatement(w).orderBy("EncounterOrServiceDateKey").collect()
    assert [(r[1], r[2], *[None if v is None else float(v) for v in r[3:]]) for r in found] == [
        (20190111, "changed", 20.0, 25.0, 5.0),
        (20190112, "removed", 30.0, None, -30.0),
        (20190114, "added", None, 5.0, 5.0),
    ]
    assert encounter_charge_report_restatement(w, first_run=dt.datetime(2019, 4, 1)).isEmpty()


def test_pseudonyms_are_stable_for_one_secret_and_hide_their_originals(spark):
    w = build(spark, base_tables() | {"billing_transaction_fact": [_line(1, 20190110, "10"), _line(2, 20190111, "20")]})
    report = encounter_charge_report(w)
    secret = "made up for this test"
    hidden = deidentified(report, w.date_dim, secret)
    same = deidentified(report, w.date_dim, secret)
    other = deidentified(report, w.date_dim, "another one")
    kept = [c for c in report.columns if c in hidden.columns and c not in IDENTIFIERS]
    assert hidden.exceptAll(same).isEmpty()
    assert hidden.select(kept).exceptAll(report.select(kept)).isEmpty() and hidden.count() == report.count()
    rows = hidden.collect()
    assert {r["EncounterOrServiceYear"] for r in rows} == {2019}
    assert len({r["EncounterEpicCsn"] for r in rows}) == len({r["PrimaryMrn"] for r in rows if r["PrimaryMrn"]}) == 1
    assert {r["EncounterEpicCsn"] for r in rows}.isdisjoint({r["EncounterEpicCsn"] for r in other.collect()})
    assert secret not in str(rows) + hidden._jdf.queryExecution().toString() and "901" not in rows[0]["EncounterEpicCsn"]


def test_only_the_result_of_a_run_remains(spark):
    def folders() -> set[str]:
        fs, path = _fs(spark, shared_folder(spark))
        return {f.getPath().getName() for f in fs.listStatus(path)} if fs.exists(path) else set()

    before = folders()
    result = finished(spark, "numbers", lambda: written_once(spark.range(5), "half-way").where("id > 2"))
    assert result.count() == 2
    assert [name.rsplit("-", 1)[0] for name in folders() - before] == ["numbers"]


def test_a_window_ranks_only_its_own_transactions(spark):
    moved = _line(1, 20190110, "10"), _line(1, 20190301, "10", extracted_at=LATER)  # its current version is outside
    w = build(spark, base_tables() | {"billing_transaction_fact": [*moved, _line(2, 20190110, "20")]})
    rows = encounter_charge_report(w).where("RecordType = 'Charges'")
    assert rows.agg(F.sum("TotalChargeAmount")).first()[0] == 20
