"""Merging rows that were entered twice, and moving what refers to them."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.sources.scratch import ensure_checkpoint_dir


def same_code(code: Column) -> Column:
    """A code without outer blanks and with A-Z as a-z; NULL where nothing is left."""
    return F.nullif(F.translate(F.trim(code), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def _repointed(rows: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """``rows`` with the ids in ``column`` that ``moved`` (old_id, kept_id) lists replaced."""
    # Rows without a reference stay out of the join, where they would meet in one task.
    joined = rows.filter(F.col(column).isNotNull()).join(moved, F.col(column) == F.col("old_id"), "left")
    joined = joined.withColumn(column, F.coalesce("kept_id", column)).select(*rows.columns)
    return joined.unionByName(rows.filter(F.col(column).isNull()))


def merge_duplicates(rows: DataFrame, same: Column, self_ref: str, children: Mapping[str, tuple[DataFrame, str, Sequence[str]]]) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """(merged rows, children by name, groups left alone) after merging the ``rows`` with equal ``same``.

    Of each group the row with the smallest t_id stays and takes, for each NULL, the
    value of the smallest t_id that has one. References to the others, in ``self_ref`` and
    in the children, then name it; its own reference into its group becomes NULL.
    ``children`` gives for each table its rows, the column that refers to ``rows`` and the
    columns that must stay unique beside it. Groups whose merging would break that are
    left as they were and returned: group_key, t_id, and the name of the ``child``.
    Rows where ``same`` is NULL belong to no group, and a row repeated in full is no duplicate of itself.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keyed = rows.select("*", same.alias("group_key")).filter("group_key is not null")
    filled = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("t_id"))).alias(c) for c in rows.columns if c != "t_id"]
    groups = keyed.groupBy("group_key").agg(F.min("t_id").alias("t_id"), *filled, F.max("t_id").alias("last_id")).filter("t_id < last_id").drop("last_id").checkpoint()
    members = keyed.select(F.col("t_id").alias("old_id"), "group_key").distinct().join(groups.select("group_key", F.col("t_id").alias("kept_id")), "group_key").checkpoint()
    clashes = []
    for name, (child, ref, unique) in children.items():
        own = child.select(F.col(ref).alias("old_id"), F.col("t_id").alias("child_id"), *unique).dropna().join(members, "old_id")
        ids = own.groupBy("group_key", "kept_id", *unique).agg(F.min("child_id").alias("one"), F.max("child_id").alias("other"))
        clashes.append(ids.filter("one < other").select("group_key", F.col("kept_id").alias("t_id"), F.lit(name).alias("child")).distinct())
    refused = reduce(DataFrame.unionByName, clashes).checkpoint()
    groups = groups.join(refused, "group_key", "left_anti").drop("group_key")
    members = members.join(refused, "group_key", "left_anti").drop("group_key").checkpoint()
    single = rows.join(members, F.col("t_id") == F.col("old_id"), "left_anti").withColumn("merged", F.lit(False))
    merged = _repointed(single.unionByName(groups.withColumn("merged", F.lit(True))), self_ref, members)
    merged = merged.withColumn(self_ref, F.when(~(F.col("merged") & F.col(self_ref).eqNullSafe(F.col("t_id"))), F.col(self_ref)))
    return merged.select(*rows.columns), {n: _repointed(child, ref, members) for n, (child, ref, _) in children.items()}, refused
