"""Parquet tables kept in partitions that follow from their keys, so that a load can rewrite some and leave the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"


def by_day(column: str) -> Callable[[str], Column]:
    """One partition per calendar day of a key column."""
    return lambda prefix="": F.to_date(F.col(prefix + column))


def by_hash(keys: Sequence[str], buckets: int) -> Callable[[str], Column]:
    """``buckets`` partitions of about equal size, by a hash of the key."""
    return lambda prefix="": F.pmod(F.xxhash64(*[F.col(prefix + k) for k in keys]), F.lit(buckets)).cast("int")


class PartitionedTable:
    """A table under ``path``, partitioned by an expression over its key columns.

    ``part`` gives the expression for columns behind a prefix; as it reads key columns
    only, a merge never moves a row to another partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: Callable[[str], Column]):
        self.spark, self.path, self.schema, self.part = spark, path, schema, part

    def write(self, rows: DataFrame, path: str | None = None) -> None:
        """Replace the partitions that ``rows`` has rows of; all others stay as they are.

        Large partitions are written by several tasks.
        """
        self._overwrite(rows.withColumn(PART, self.part("")).hint("rebalance", PART), path or self.path)

    def take_over(self, path: str) -> None:
        """Replace the partitions that :meth:`write` has put under ``path``; their rows lie together already and need no shuffle."""
        self._overwrite(self.read(path=path).withColumn(PART, self.part("")), self.path)

    @staticmethod
    def _overwrite(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)

    def parts_of(self, rows: DataFrame, prefix: str = "") -> list:
        """The partitions that ``rows`` belong to: at most as many values as the table has partitions or gets new ones."""
        return [r[0] for r in rows.select(self.part(prefix).alias(PART)).distinct().collect()]

    def read(self, parts: list | None = None, path: str | None = None) -> DataFrame:
        """The whole table, or the given partitions, of which alone the files are read."""
        kind = self.spark.createDataFrame([], self.schema).select(self.part("").alias(PART)).schema[0].dataType
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(PART, kind)])).parquet(path or self.path)
        if parts is not None:
            known = [p for p in parts if p is not None]
            wanted = [F.col(PART).isin(known)] if known else []
            rows = rows.filter(reduce(or_, [*wanted, *([F.col(PART).isNull()] if None in parts else [])], F.lit(False)))
        return rows.select(*self.schema.names)
