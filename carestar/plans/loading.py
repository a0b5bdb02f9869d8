"""Loading the warehouse with declared schemas: validation, quarantine and load counts.

Each job passes over its input once: rows are tagged with their outcome and
written partitioned by it, so the loaded (or validated) table and the
quarantine are the two partitions of one write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.plans.quality import validated_transactions
from carestar.sources.schemas import TABLES, table_schema
from carestar.sources.warehouse import read_table

OUTCOME = "Outcome"


def loaded_path(out_path: str, name: str) -> str:
    return f"{out_path}/{name}/{OUTCOME}=loaded"


def quarantine_path(out_path: str, name: str) -> str:
    return f"{out_path}/{name}/{OUTCOME}=quarantine"


def load_tables(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Validate and load the ten tables; return per-table load counts.

    Every stored schema is checked against its declaration before any data
    is read: a missing column or a type mismatch raises.  Rows whose first
    column is NULL land in the table's quarantine partition, the rest in its
    loaded partition.  The counts are read back from what was written.
    """
    for name in TABLES:
        read_table(spark, base, name, validate=True)
    counts = []
    for name in TABLES:
        df = read_table(spark, base, name)
        key = table_schema(name).fields[0].name
        outcome = F.when(F.col(key).isNull(), F.lit("quarantine")).otherwise(F.lit("loaded"))
        marked = df.withColumn(OUTCOME, outcome)
        marked.write.mode("overwrite").partitionBy(OUTCOME).parquet(f"{out_path}/{name}")
        written = spark.read.schema(marked.schema).parquet(f"{out_path}/{name}")
        per_key = (
            written.groupBy(OUTCOME, key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy()
            .agg(
                F.sum("_n").alias("RowsRead"),
                F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("RowsNullKey"),
                F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))).alias("RowsRepeatedKey"),
            )
        )
        counts.append(
            per_key.select(
                F.lit(name).alias("TableName"),
                F.coalesce("RowsRead", F.lit(0)).cast("bigint").alias("RowsRead"),
                F.coalesce("RowsNullKey", F.lit(0)).cast("bigint").alias("RowsNullKey"),
                F.coalesce("RowsRepeatedKey", F.lit(0)).cast("bigint").alias("RowsRepeatedKey"),
                (F.coalesce("RowsRead", F.lit(0)) - F.coalesce("RowsNullKey", F.lit(0))).cast("bigint").alias("RowsLoaded"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


def split_validated_transactions(transactions: DataFrame, date_dim: DataFrame, out_path: str) -> DataFrame:
    """Write current transactions with their first broken rule, partitioned clean / quarantine.

    ``{out_path}/Outcome=validated`` holds the clean rows and
    ``{out_path}/Outcome=quarantine`` the others with ``Reason``.  Returns
    the quarantined rows read back from the written table.
    """
    rows = validated_transactions(transactions, date_dim)
    outcome = F.when(F.col("Reason").isNull(), F.lit("validated")).otherwise(F.lit("quarantine"))
    marked = rows.withColumn(OUTCOME, outcome)
    marked.write.mode("overwrite").partitionBy(OUTCOME).parquet(out_path)
    spark = transactions.sparkSession
    return (
        spark.read.schema(marked.schema).parquet(out_path)
        .where(F.col(OUTCOME) == "quarantine")
        .select("billing_transaction_key", "Reason", "transaction_type", "service_date_key", "amount")
    )
