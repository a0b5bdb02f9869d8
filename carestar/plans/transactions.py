"""Current billing transactions and the checks on repeated extracts.

The transaction table receives every extract of a transaction line: exact
copies, and corrected copies with a later ``extracted_at``.  The current
version of a line is the row with the greatest ``extracted_at`` for its
``billing_transaction_key``; rows equal in key and extract time are copies,
so the choice is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import known_dates
from carestar.operators.relational import bounded_broadcast, latest_per_key
from carestar.params import CHARGE
from carestar.sources.keyed import KeyedTable


def current_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction key: its latest extract, all columns unchanged.

    Planned as a ranked window with a partial top-1 before the shuffle, so a
    key with many copies is reduced map-side.  Column pruning reaches the scan.
    """
    return latest_per_key(transactions, "billing_transaction_key", F.desc("extracted_at"))


def current_charges(transactions: DataFrame) -> DataFrame:
    """Current transactions whose type is exactly 'Charge'.

    The type test runs after the latest version is chosen: a later extract
    may change a line's type.
    """
    return current_transactions(transactions).where(F.col("transaction_type") == CHARGE)


def current_charges_between(transactions: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Current charge lines with a service date key from ``lo`` to ``hi``.

    A version outside the span matters only by being later than one inside, so it is ranked
    by its key and extract time alone: all its other columns are emptied before the shuffle.
    """
    inside = F.col("service_date_key").between(F.lit(lo), F.lit(hi))
    ranked_by = ("billing_transaction_key", "extracted_at")
    versions = transactions.where(F.col("billing_transaction_key").isNotNull()).select(
        *[F.col(c) if c in ranked_by else F.when(inside, F.col(c)).alias(c) for c in transactions.columns]
    )
    return current_charges(versions).where(inside)


def transaction_exact_duplicates(transactions: DataFrame) -> DataFrame:
    """Transaction keys stored more than once, split into exact copies and changed versions.

    Whole-row distinctness is computed by grouping on every column (NULLs equal),
    with partial aggregation, so a key with many copies does not gather in one task.
    """
    cols = transactions.columns
    distinct_rows = (
        transactions.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("billing_transaction_key")
        .agg(
            F.sum("_copies").alias("Rows"),
            F.count(F.lit(1)).alias("_distinct_rows"),
            F.count_distinct("extracted_at").alias("Versions"),
            F.count_distinct("amount").alias("_amounts"),
            F.max(F.col("amount").isNull().cast("int")).alias("_null_amount"),
        )
    )
    return distinct_rows.where(F.col("Rows") > 1).select(
        "billing_transaction_key",
        F.col("Rows").cast("bigint").alias("Rows"),
        F.col("Versions").cast("bigint").alias("Versions"),
        (F.col("Rows") - F.col("_distinct_rows")).cast("bigint").alias("ExactCopies"),
        ((F.col("_amounts") + F.col("_null_amount")) > 1).alias("AmountChanged"),
    )


def late_charges(transactions: DataFrame, date_dim: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Current charge lines posted more than ``min_lag_days`` after their service date."""
    dates = known_dates(date_dim).select(F.col("date_key").alias("_k"), F.col("date_value").alias("_d"))
    lines = current_charges(transactions).join(
        bounded_broadcast(dates), F.col("service_date_key") == F.col("_k")
    )
    lag = F.datediff(F.to_date("posted_at"), F.col("_d"))
    return lines.where(lag > min_lag_days).select(
        "billing_transaction_key",
        "encounter_key",
        "service_date_key",
        "post_date_key",
        "billing_system_type",
        "amount",
        lag.cast("int").alias("LagDays"),
    )


class CurrentTransactionStore(KeyedTable):
    """The current transaction table: for each key the version with the latest ``extracted_at``.

    An extract holds keys of every bucket, so one bucket serves as well as many.
    """

    def __init__(self, spark, path: str, schema):
        super().__init__(spark, path, schema, ["billing_transaction_key"], "extracted_at", buckets=1)
