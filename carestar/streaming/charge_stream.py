"""Running net charges per encounter and billing system as transaction extracts arrive.

The transaction table is read as a file stream.  Each micro-batch ranks the
versions of every line once, and totals the current lines of type 'Charge' per
group (net amount, lines and last posting).  Of these totals it writes only
those that it can have changed: of the groups of the lines that arrived, and of
the versions that they replace.  Lines and totals are keyed tables, so a batch
writes in proportion to what arrived.

Nothing is counted twice: a batch stores its totals before its lines, and a batch
that is replayed after a stop finds the same groups and the same totals again.
The stream's own progress lives in its checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.params import CHARGE
from carestar.plans.transactions import CurrentTransactionStore, current_transactions
from carestar.sources.keyed import KeyedTable
from carestar.sources.schemas import schema_of, table_schema
from carestar.sources.sinks import removed_after, written_once

STATE_COLUMNS = (
    "billing_transaction_key",
    "extracted_at",
    "transaction_type",
    "encounter_key",
    "billing_system_type",
    "amount",
    "posted_at",
)

GROUP = ("encounter_key", "billing_system_type")

TOTALS_SCHEMA = schema_of(
    "encounter_key bigint, billing_system_type string, NetAmount decimal(28,2), Lines bigint, "
    "LastPostedAt timestamp_ntz, Batch bigint"
)


def running_totals(state: DataFrame) -> DataFrame:
    """Net amount, line count and last posting per encounter and system over current charges."""
    return (
        state.where(F.col("transaction_type") == CHARGE)
        .groupBy(*GROUP)
        .agg(
            F.sum("amount").alias("NetAmount"),
            F.count(F.lit(1)).alias("Lines"),
            F.max("posted_at").alias("LastPostedAt"),
        )
    )


def changed_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Running totals of each group with a version of a line in ``arrived``, over the lines of both.

    Groups that lost their last line stay, with no lines, to replace their earlier totals.
    """
    versions = stored.withColumn("_new", F.lit(False)).unionByName(arrived.withColumn("_new", F.lit(True)))
    line = Window.partitionBy("billing_transaction_key")
    ranked = versions.withColumns(
        {
            "_changed": F.max("_new").over(line),
            "_rank": F.row_number().over(line.orderBy(F.desc("extracted_at"))),
        }
    )
    counts = (F.col("_rank") == 1) & (F.col("transaction_type") == CHARGE)
    totals = ranked.groupBy(*GROUP).agg(
        F.sum(F.when(counts, F.col("amount"))).alias("NetAmount"),
        F.count_if(counts).alias("Lines"),
        F.max(F.when(counts, F.col("posted_at"))).alias("LastPostedAt"),
        F.max("_changed").alias("_changed"),
    )
    return totals.where("_changed").drop("_changed")


class ChargePostingStream:
    """Keeps the running totals of a stream of transaction extract files."""

    def __init__(self, spark: SparkSession, source_path: str, job_path: str, files_per_batch: int = 1):
        self.spark = spark
        self.source_path = source_path
        self.job_path = job_path.rstrip("/")
        self.files_per_batch = files_per_batch
        fields = [f for f in table_schema("billing_transaction_fact").fields if f.name in STATE_COLUMNS]
        self.lines = CurrentTransactionStore(spark, f"{self.job_path}/lines", T.StructType(fields))
        self.totals = KeyedTable(spark, f"{self.job_path}/totals", TOTALS_SCHEMA, GROUP, "Batch", buckets=1)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        with removed_after(self.spark, "charge-posting"):
            arrived = written_once(current_transactions(batch.select(*STATE_COLUMNS)), "arrived")
            fresh = changed_totals(self.lines.versions(), arrived)
            self.totals.upsert(fresh.withColumn("Batch", F.lit(batch_id).cast("bigint")))
            self.lines.upsert(arrived)

    def run(self) -> DataFrame:
        """Process every file available now, then return the latest running result."""
        schema = table_schema("billing_transaction_fact")
        stream = (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.source_path)
        )
        query = (
            stream.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", f"{self.job_path}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.totals.current().where("Lines > 0").drop("Batch")
