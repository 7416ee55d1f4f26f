"""Dataset and basket registry rows made from definitions.

Definitions may be a DataFrame of any size or a mapping of label to attributes;
the label only names a definition and is never stored. Values travel as data,
so quotes in names cannot break anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATASET_TABLE = "t_ili2db_dataset"
BASKET_TABLE = "t_ili2db_basket"

# The attachment key every seeded basket carries.
ATTACHMENT_KEY = "-"


def _definitions(spark: SparkSession, defs: DataFrame | Mapping[str, Mapping], ddl: str) -> DataFrame:
    if isinstance(defs, DataFrame):
        return defs
    fields = [f.split()[0] for f in ddl.split(",")]
    rows = [tuple([label] + [attrs.get(f) for f in fields[1:]]) for label, attrs in defs.items()]
    return spark.createDataFrame(rows, ddl)


def dataset_rows(defs: DataFrame | Mapping[str, Mapping], spark: SparkSession | None = None) -> DataFrame:
    """One ``(t_id, datasetname)`` registry row per definition, values as given."""
    df = _definitions(spark, defs, "label string, t_id bigint, datasetname string")
    return df.select(F.col("t_id").cast("bigint").alias("t_id"),
                     F.col("datasetname").cast("string").alias("datasetname"))


def basket_rows(defs: DataFrame | Mapping[str, Mapping], spark: SparkSession | None = None) -> DataFrame:
    """One basket registry row per definition.

    ``dataset`` is the definition's ``dataset_t_id``; ``t_ili_tid`` is a fresh
    version-4 UUID per row, drawn anew on every run, so write the rows once and
    read them back rather than recomputing them. ``attachmentkey`` is ``'-'`` and
    ``domains`` NULL.
    """
    df = _definitions(spark, defs, "label string, t_id bigint, dataset_t_id bigint, topic string")
    return df.select(
        F.col("t_id").cast("bigint").alias("t_id"),
        F.col("dataset_t_id").cast("bigint").alias("dataset"),
        F.col("topic").cast("string").alias("topic"),
        F.expr("uuid()").alias("t_ili_tid"),
        F.lit(ATTACHMENT_KEY).alias("attachmentkey"),
        F.lit(None).cast("string").alias("domains"),
    )
