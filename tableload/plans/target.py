"""A target schema: its catalog plus its versioned tables in a store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tableload.operators import ids, registry
from tableload.sources.store import State, Store
from tableload.spec import Catalog


class TargetSchema:
    """Catalog and store of one target schema.

    ``create`` starts a schema from existing Parquet tables (they are pointed
    at, not copied) and seeds both registries from their definitions.
    """

    def __init__(self, spark: SparkSession, catalog: Catalog, store: Store):
        self.spark = spark
        self.catalog = catalog
        self.store = store

    @classmethod
    def create(cls, spark: SparkSession, root: str, catalog: Catalog, files: Mapping[str, str],
               dataset_defs: DataFrame | None = None, basket_defs: DataFrame | None = None,
               next_id: int | None = None) -> "TargetSchema":
        store = Store(spark, root)
        tables = {}
        for name in catalog.names():
            spec = catalog[name]
            segments = [files[name]] if name in files else []
            tables[name] = Store.entry(spec.schema, segments)
        base = store.state()
        if registry.DATASET_TABLE in catalog and dataset_defs is not None:
            ds = registry.dataset_rows(dataset_defs)
            tables[registry.DATASET_TABLE] = Store.entry(
                catalog[registry.DATASET_TABLE].schema, [store.write_segment(ds, registry.DATASET_TABLE)])
        if registry.BASKET_TABLE in catalog and basket_defs is not None:
            bs = registry.basket_rows(basket_defs)
            tables[registry.BASKET_TABLE] = Store.entry(
                catalog[registry.BASKET_TABLE].schema, [store.write_segment(bs, registry.BASKET_TABLE)])
        schema = cls(spark, catalog, store)
        state = store.commit(base, tables=tables)
        counter = next_id if next_id is not None else schema.sync_counter(state)
        store.commit(state, next_id=counter)
        return schema

    def state(self) -> State:
        return self.store.state()

    def read(self, table: str, state: State | None = None) -> DataFrame:
        return self.store.read(table, state)

    def id_tables(self, state: State | None = None, names: list[str] | None = None) -> list[DataFrame]:
        st = state or self.state()
        out = []
        for name in names or self.catalog.names():
            spec = self.catalog[name]
            if spec.id_col and name in st.tables:
                out.append(self.read(name, st).select(spec.id_col))
        return out

    def counter(self, state: State | None = None) -> int:
        """The schema's next free id as recorded by the last commit."""
        st = state or self.state()
        return st.next_id if st.next_id is not None else self.sync_counter(st)

    def sync_counter(self, state: State | None = None, names: list[str] | None = None) -> int:
        """One above the largest id in the schema, never below the stored counter."""
        st = state or self.state()
        frames = self.id_tables(st, names)
        current = st.next_id or 1
        return ids.next_id_value(frames, current) if frames else current
