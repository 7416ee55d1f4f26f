"""Comparing what was delivered with what a table holds after the load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def values_not_stored(delivered: DataFrame, stored: DataFrame, key: Sequence[str], batch_col: str) -> DataFrame:
    """Every value of ``delivered`` that ``stored`` doesn't hold: ``key``, column_name, ``batch_col`` and stored.

    Both have the same columns, but for ``batch_col`` in ``delivered``. What counts per
    key and column is the highest batch with a value; where that batch has several, one
    of them has to be stored. ``stored`` tells whether the table has the key at all. Keys
    with a NULL part are never stored. One join and one grouping by the same key.
    """
    columns = stored.columns
    held = stored.select(*[F.col(c).alias(f"held_{c}") for c in columns], F.lit(True).alias("is_held"))
    both = delivered.join(held, [F.col(c) == F.col(f"held_{c}") for c in key], "left")
    # Of the latest values, one that is stored is the largest.
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(batch_col, F.coalesce(F.col(c) == F.col(f"held_{c}"), F.lit(False)).alias("same")))).alias(f"latest_{c}") for c in columns]
    per_key = both.groupBy(*key).agg(F.coalesce(F.max("is_held"), F.lit(False)).alias("stored"), *latest)
    verdicts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"latest_{c}").alias("latest")) for c in columns])
    rows = per_key.select(*key, "stored", F.explode(F.filter(verdicts, lambda v: ~v["latest"]["same"])).alias("v"))
    return rows.select(*key, "v.column_name", F.col(f"v.latest.{batch_col}").alias(batch_col), "stored")
