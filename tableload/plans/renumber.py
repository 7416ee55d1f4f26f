"""Giving the rows of several tables new ids, with all references between them.

The maps from old to new ids are made for every table first. References are replaced
afterwards, so it makes no difference whether they form cycles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.operators.ids import check_range, dense_index
from tableload.spec import Catalog


def id_maps(models: Mapping[str, DataFrame], catalog: Catalog, start: int) -> tuple[dict[str, DataFrame], int]:
    """(per table its ``old_id`` and ``new_id``, next free id): consecutive from ``start``, table after table, each by old id."""
    maps = {}
    for name, rows in models.items():
        numbered, count = dense_index(rows.select(F.col(catalog[name].id_col).alias("old_id")), ["old_id"])
        check_range(start, count)
        maps[name] = numbered.select("old_id", (F.col("_k") + start).alias("new_id"))
        start += count
    return maps, start


def renumbered(name: str, rows: DataFrame, maps: Mapping[str, DataFrame], catalog: Catalog, old_id: str) -> DataFrame:
    """``rows`` of table ``name`` with new ids and references, and the old id as ``old_id``.

    References to tables without a map stay as they are; NULL stays NULL.
    """
    spec = catalog[name]
    out = rows.withColumn(old_id, F.col(spec.id_col))
    for column, table in [(spec.id_col, name), *((fk.column, fk.ref_table) for fk in spec.foreign_keys if fk.ref_table in maps)]:
        to = maps[table].select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
        # Rows without a reference stay out of the join, where they would meet in one task.
        joined = out.filter(F.col(column).isNotNull()).join(to, F.col(column) == F.col("_old")).withColumn(column, F.col("_new")).drop("_old", "_new")
        out = joined.unionByName(out.filter(F.col(column).isNull()))
    return out
