"""Picking rows out of a schema together with everything they refer to."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.operators.checks import any_rows
from tableload.sources.scratch import ensure_checkpoint_dir
from tableload.spec import Catalog


def _references(name: str, rows: DataFrame, tables: Mapping[str, DataFrame], catalog: Catalog, *kept: str) -> list[DataFrame]:
    """(``kept``, to_table, to_id) for the references of ``rows``, which belong to table ``name``."""
    return [rows.filter(F.col(fk.column).isNotNull()).select(*kept, F.lit(fk.ref_table).alias("to_table"), F.col(fk.column).alias("to_id"))
            for fk in catalog[name].foreign_keys if fk.ref_table in tables]


def rows_with_references(tables: Mapping[str, DataFrame], catalog: Catalog, own: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, t_id, own)`` of the rows whose t_id is in ``own`` and of all rows they refer to, directly or not.

    Cycles end; NULL and dangling references lead nowhere. Each round follows the rows
    added by the one before. Rows of tables that nothing refers to are read once, for
    the first round, as no later one can reach them.
    """
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    union = DataFrame.unionByName
    taken = reduce(union, [ids.select(F.lit(t).alias("table_name"), "t_id").distinct() for t, ids in own.items()]).withColumn("own", F.lit(True)).checkpoint()
    reached = sorted({parent for _, _, parent in catalog.edges(include_self=True)} & set(tables))
    if not reached:
        return taken
    known = reduce(union, [tables[t].select(F.lit(t).alias("to_table"), F.col("t_id").alias("to_id")) for t in reached])
    steps = [r for t in reached for r in _references(t, tables[t].withColumn("table_name", F.lit(t)), tables, catalog, "table_name", "t_id")]
    first = [r for t, ids in own.items() for r in _references(t, tables[t].join(ids, "t_id", "left_semi"), tables, catalog)]
    steps = reduce(union, steps).join(known, ["to_table", "to_id"], "left_semi").checkpoint() if steps else None
    found = reduce(union, first).join(known, ["to_table", "to_id"], "left_semi") if first else None
    while found is not None:
        new = found.select(F.col("to_table").alias("table_name"), F.col("to_id").alias("t_id")).distinct().join(taken, ["table_name", "t_id"], "left_anti").checkpoint()
        if not any_rows(new):
            break
        taken = taken.unionByName(new.withColumn("own", F.lit(False))).checkpoint()
        found = steps.join(new, ["table_name", "t_id"], "left_semi") if steps is not None else None
    return taken
