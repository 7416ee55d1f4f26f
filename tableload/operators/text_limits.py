"""Texts that are too long for their column, all of them instead of the first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.functions.expressions import cut_blanks, fits_text


def too_long_texts(df: DataFrame, limits: Mapping[str, int], id_col: str = "t_id") -> DataFrame:
    """A row per value with more characters than its column takes: the row's id, ``column_name``, ``max_length`` and ``length``.

    Blanks beyond the limit don't count, as they are cut on loading.
    """
    found = [F.when(~fits_text(F.col(c), n), F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_length"), F.char_length(c).alias("length")))
             for c, n in limits.items()]
    if not found:
        return df.select(id_col, F.lit("").alias("column_name"), F.lit(0).alias("max_length"), F.lit(0).alias("length")).limit(0)
    return df.select(id_col, F.explode(F.filter(F.array(*found), lambda v: v.isNotNull())).alias("v")).select(id_col, "v.*")


def within_limits(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """``df`` with the blanks cut that lie beyond a column's limit."""
    return df.withColumns({c: cut_blanks(F.col(c), n) for c, n in limits.items()})
