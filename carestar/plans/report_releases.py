"""The charge report as it was, and as readers outside the care team may see it."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import known_dates
from carestar.operators.relational import bounded_broadcast
from carestar.params import ReportParams
from carestar.plans.report import scoped_report, window_scope
from carestar.sources.warehouse import Warehouse

CHARGE_BRANCHES = ("visit_charges", "non_visit_charges")


def encounter_charge_report_restatement(
    w: Warehouse, params: ReportParams = ReportParams(), first_run: dt.datetime = dt.datetime(2019, 2, 2)
) -> DataFrame:
    """Encounters whose charges in the report differ between its run at ``first_run`` and now.

    The first version knows only what had been extracted by then.  Both versions
    meet in one aggregation by encounter and service date, where NULL is a value;
    it needs no join.
    """
    scope = window_scope(w, params)
    known_then = w.billing_transaction_fact.where(F.col("extracted_at") < F.lit(first_run).cast("timestamp_ntz"))

    def charges(version: Warehouse, first: bool) -> DataFrame:
        rows = scoped_report(version, scope, CHARGE_BRANCHES)
        return rows.select("EncounterEpicCsn", "EncounterOrServiceDateKey", "TotalChargeAmount", F.lit(first).alias("_first"))

    both = charges(w.replace(billing_transaction_fact=known_then), True).unionByName(charges(w, False))
    amount = F.col("TotalChargeAmount").cast("decimal(28,2)")
    sums = both.groupBy("EncounterEpicCsn", "EncounterOrServiceDateKey").agg(
        F.sum(F.when(F.col("_first"), amount)).alias("FirstAmount"), F.sum(F.when(~F.col("_first"), amount)).alias("CurrentAmount")
    )
    change = F.when(F.col("FirstAmount").isNull(), "added").when(F.col("CurrentAmount").isNull(), "removed").otherwise("changed")
    nothing = F.lit(0).cast("decimal(38,2)")
    return sums.where(~F.col("FirstAmount").eqNullSafe(F.col("CurrentAmount"))).select(
        "EncounterEpicCsn",
        "EncounterOrServiceDateKey",
        change.alias("Change"),
        F.col("FirstAmount").cast("decimal(38,2)").alias("FirstAmount"),
        F.col("CurrentAmount").cast("decimal(38,2)").alias("CurrentAmount"),
        (F.coalesce("CurrentAmount", nothing) - F.coalesce("FirstAmount", nothing)).cast("decimal(38,2)").alias("Difference"),
    )


#: Columns that name a patient, an encounter or an account.
IDENTIFIERS = ("EncounterEpicCsn", "PrimaryMrn", "HospitalAccountEpicId", "PrimaryProfessionalAccountEpicId")

#: Date keys, and the columns that hold their years instead.
YEARS = {"EncounterOrServiceDateKey": "EncounterOrServiceYear", "ClosedDateKey": "ClosedYear"}


def pseudonym(value: Column, secret: str, purpose: str) -> Column:
    """A keyed hash (HMAC-SHA-256) of ``value`` in 64 letters; NULL stays NULL.

    Without ``secret`` nobody can try out values.  The key is derived from the
    secret and ``purpose``, so equal values of two purposes cannot be linked, and
    a plan shows only that derived key.  Pseudonyms have no digits, so no number is part of its own.
    """
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value.cast("string"), "UTF-8")), 256))), 256)
    return F.translate(digest, "0123456789abcdef", "ghijklmnopqrstuv")


def deidentified(report: DataFrame, date_dim: DataFrame, secret: str) -> DataFrame:
    """``report`` with pseudonyms for its identifiers and years for its dates; all other columns stay."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    dates = known_dates(date_dim)
    columns = []
    for name in report.columns:
        if name in IDENTIFIERS:
            columns.append(pseudonym(F.col(name), secret, name).alias(name))
        elif name in YEARS:
            year = dates.select(F.col("date_key").alias(f"_{name}"), F.year("date_value").alias(YEARS[name]))
            report = report.join(bounded_broadcast(year), F.col(name) == F.col(f"_{name}"), "left")
            columns.append(F.col(YEARS[name]))
        else:
            columns.append(F.col(name))
    return report.select(*columns)


def encounter_charge_report_by_provider_month(w: Warehouse, params: ReportParams) -> DataFrame:
    """The report's charge rows summed per appointment provider, as labelled there, and calendar month."""
    rows = scoped_report(w, window_scope(w, params), CHARGE_BRANCHES)
    months = w.date_dim.select(F.col("date_key").alias("_key"), F.col("year_month").alias("YearMonth"))
    dated = rows.join(bounded_broadcast(months), F.col("EncounterOrServiceDateKey") == F.col("_key"), "left")
    amounts = ("PBChargeAmount", "HBChargeAmount", "TotalChargeAmount")
    return dated.groupBy("AppointmentProvider", "YearMonth").agg(
        F.count_distinct("EncounterEpicCsn").alias("Encounters"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)").alias(name) for name in amounts],
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in ("PBChargeCount", "HBChargeCount")],
    )
