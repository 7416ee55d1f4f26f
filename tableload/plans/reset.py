"""Resetting a target schema: restart the counter, clear both registries and
everything depending on them, then seed the registries from definitions.

The registries are built and checked before anything is cleared, so a bad
definition refuses the reset and changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.functions.expressions import is_uuid_v4
from tableload.operators import cascade, checks, ids, registry
from tableload.spec import Catalog, TableSpec


class RefusedLoad(ValueError):
    """A load or reset was refused before anything was written."""


def with_uuid_check(baskets: DataFrame, col: str = "t_ili_tid", flag: str = "uuid_valid") -> DataFrame:
    """Add ``flag``: the row's UUID is a well-formed version 4 that no other row shares.

    The count runs over a window on the same projection, so each random UUID is
    drawn once and compared with itself.
    """
    shared = F.count(F.lit(1)).over(Window.partitionBy(col))
    return baskets.withColumn(flag, is_uuid_v4(F.col(col)) & (shared == 1))


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row ``(table_name, rows)`` per table, all counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in sorted(tables.items())]
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_violations(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> list[str]:
    """Names of the catalog rules ``df`` breaks (required, unique, references)."""
    broken = []
    if spec.required and checks.any_rows(checks.null_violations(df, list(spec.required))):
        broken.append("required")
    for name, cols in spec.unique_keys.items():
        if checks.any_rows(checks.duplicate_keys(df, list(cols))):
            broken.append(f"unique {name}")
    for fk in spec.foreign_keys:
        parent = parents.get(fk.ref_table)
        if parent is not None and checks.any_rows(checks.orphan_rows(df, parent, fk.column, fk.ref_column)):
            broken.append(f"reference {fk.column}")
    return broken


def seed_registries(spark: SparkSession, catalog: Catalog, dataset_defs, basket_defs,
                    datasets: str = registry.DATASET_TABLE, baskets: str = registry.BASKET_TABLE,
                    ) -> tuple[DataFrame, DataFrame]:
    """Build both registries from definitions and check them against the catalog."""
    if dataset_defs is None or basket_defs is None:
        raise RefusedLoad("a reset needs both the dataset and the basket definitions")
    ds = registry.dataset_rows(dataset_defs, spark)
    bs = registry.basket_rows(basket_defs, spark)
    problems = []
    if datasets in catalog:
        problems += [f"{datasets}: {p}" for p in catalog_violations(ds, catalog[datasets], {})]
    if baskets in catalog:
        problems += [f"{baskets}: {p}" for p in
                     catalog_violations(bs.drop("t_ili_tid"),
                                        _without(catalog[baskets], "t_ili_tid"), {datasets: ds})]
    if problems:
        raise RefusedLoad("seeded registry rows break the catalog: " + "; ".join(problems))
    return ds, bs


def _without(spec: TableSpec, column: str) -> TableSpec:
    return TableSpec(spec.name, spec.schema, tuple(c for c in spec.required if c != column),
                     {k: v for k, v in spec.unique_keys.items() if column not in v},
                     tuple(fk for fk in spec.foreign_keys if fk.column != column),
                     spec.defaults, spec.id_col)


def next_id_after_reset(tables: Mapping[str, DataFrame], catalog: Catalog, seeded_rows: int) -> int:
    """The larger of 1 plus the seeded row count and one above the largest id left."""
    with_ids = [df for name, df in tables.items()
                if name in catalog and catalog[name].id_col and catalog[name].id_col in df.columns]
    high = ids.next_id_value(with_ids, current=1) if with_ids else 1
    return max(1 + seeded_rows, high)


def reset_target(spark: SparkSession, catalog: Catalog, tables: Mapping[str, DataFrame],
                 dataset_defs, basket_defs, enabled: bool = True,
                 datasets: str = registry.DATASET_TABLE, baskets: str = registry.BASKET_TABLE,
                 ) -> DataFrame:
    """Reset an in-memory schema and report ``(table_name, rows, next_id)`` per table."""
    if not enabled:
        return spark.createDataFrame([], "table_name string, rows bigint, next_id bigint")
    ds, bs = seed_registries(spark, catalog, dataset_defs, basket_defs, datasets, baskets)
    cleared, _ = cascade.clear_cascade(tables, catalog, [datasets, baskets])
    cleared[datasets] = ds
    cleared[baskets] = bs
    seeded = ds.count() + bs.count()
    nxt = next_id_after_reset(cleared, catalog, seeded)
    return row_counts(spark, cleared).withColumn("next_id", F.lit(nxt).cast("bigint"))


reset_frames = reset_target


def reset_schema(schema, dataset_defs, basket_defs, enabled: bool = True,
                 datasets: str = registry.DATASET_TABLE, baskets: str = registry.BASKET_TABLE) -> int | None:
    """Reset a stored target schema in one commit and return the new counter.

    Both registries are built and checked first; a bad definition refuses the
    reset before anything is written. The dataset registry is written, then the
    basket registry (its UUIDs are drawn once, by that write); dependent tables
    are emptied in the same commit, so a stop midway leaves the schema as it
    was and the job can simply run again. The counter restarts at 1 and ends at
    the larger of 1 plus the seeded rows and one above the largest id left.
    With ``enabled`` False nothing is checked beyond the definitions' presence
    and nothing changes.
    """
    if dataset_defs is None or basket_defs is None:
        raise RefusedLoad("a reset needs both the dataset and the basket definitions")
    if not enabled:
        return None
    spark, catalog, store = schema.spark, schema.catalog, schema.store
    ds, bs = seed_registries(spark, catalog, dataset_defs, basket_defs, datasets, baskets)
    state = schema.state()
    cleared = cascade.clear_order(catalog, [t for t in cascade.closure(catalog, [datasets, baskets])
                                            if t in state.tables])
    ds_seg = store.write_segment(ds, datasets)
    bs_seg = store.write_segment(bs, baskets)
    tables = {t: {**state.tables[t], "segments": []} for t in cleared}
    tables[datasets] = {**state.tables[datasets], "segments": [ds_seg]}
    tables[baskets] = {**state.tables[baskets], "segments": [bs_seg]}
    seeded_ds = spark.read.schema(catalog[datasets].schema).parquet(ds_seg)
    seeded_bs = spark.read.schema(catalog[baskets].schema).parquet(bs_seg)
    left = [seeded_ds, seeded_bs] + [
        store.read(t, state).select(catalog[t].id_col) for t in catalog.names()
        if t not in cleared and t not in (datasets, baskets) and catalog[t].id_col and t in state.tables]
    counts = seeded_ds.count() + seeded_bs.count()
    nxt = max(1 + counts, ids.next_id_value(left, current=1))
    store.commit(state, tables=tables, next_id=nxt)
    return nxt


def reset_schema_retrying(schema, dataset_defs, basket_defs, stats: dict | None = None,
                          max_retries: int = 20) -> int | None:
    """``reset_schema``, recomputed when another writer commits first."""
    from tableload.sources.store import ConcurrentCommitError

    stats = stats if stats is not None else {}
    stats.setdefault("retries", 0)
    while True:
        try:
            return reset_schema(schema, dataset_defs, basket_defs)
        except ConcurrentCommitError:
            stats["retries"] += 1
            if stats["retries"] > max_retries:
                raise
