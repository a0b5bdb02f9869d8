"""Loading the warehouse with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.sources.schemas import TABLES, table_schema


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the stored Parquet schema (footer only, no data read) with the declaration.

    Raises :class:`SchemaMismatch` on a missing column or a type mismatch.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in table_schema(name).fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str, validate: bool = False) -> DataFrame:
    """Read one warehouse table with its declared column names and types."""
    path = table_path(base, name)
    if validate:
        check_stored_schema(spark, path, name)
    schema = table_schema(name)
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Warehouse:
    """The ten warehouse tables as DataFrames (lazy scans)."""

    date_dim: DataFrame
    appointment_profile_dim: DataFrame
    department_dim: DataFrame
    place_of_service_dim: DataFrame
    provider_dim: DataFrame
    patient_dim: DataFrame
    encounter_fact: DataFrame
    visit_fact: DataFrame
    billing_account_fact: DataFrame
    billing_transaction_fact: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.date_dim.sparkSession

    def replace(self, **tables: DataFrame) -> "Warehouse":
        """A copy with some tables swapped, e.g. for a pre-merged transaction table."""
        current = {name: getattr(self, name) for name in TABLES}
        current.update(tables)
        return Warehouse(**current)


def load_warehouse(spark: SparkSession, base: str, validate: bool = False) -> Warehouse:
    """Scan the ten tables stored as ``{base}/{name}.parquet``."""
    return Warehouse(**{name: read_table(spark, base, name, validate) for name in TABLES})


def warehouse_from_frames(frames: dict[str, DataFrame]) -> Warehouse:
    """Build a warehouse from DataFrames, casting each to its declared schema."""
    out = {}
    for name in TABLES:
        schema = table_schema(name)
        df = frames[name]
        out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return Warehouse(**out)
