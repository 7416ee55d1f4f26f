"""Reading the input tables of a job: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableload.spec import Catalog


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """``base/name.parquet``, with a declared schema when given (no inference)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_catalog(spark: SparkSession, base: str, name: str = "target_columns") -> Catalog:
    """The target schema's declared columns and constraints."""
    return Catalog.from_frame(spark, read_table(spark, base, name))
