"""Target table declarations.

Parquet tables keep no constraints, so a target schema's keys, required columns,
references and defaults are declared here, either by hand or from a catalog table
with one row per target column (see :meth:`Catalog.from_frame`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of the owning table references ``ref_table.ref_column``."""

    column: str
    ref_table: str
    ref_column: str


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of one target table.

    ``unique_keys`` maps a constraint name to its columns; ``defaults`` maps a
    column to a SQL literal applied only when an insert lacks the column.
    """

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    unique_keys: dict[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)
    id_col: str | None = "t_id"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def column_field(self, name: str) -> T.StructField:
        lowered = name.lower()
        for f in self.schema.fields:
            if f.name.lower() == lowered:
                return f
        raise KeyError(f"{self.name} has no column {name!r}")

    def has(self, name: str) -> bool:
        lowered = name.lower()
        return any(f.name.lower() == lowered for f in self.schema.fields)

    def references_to(self, table: str) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.ref_table == table]


def parse_types(columns: list[tuple[str, str]]) -> T.StructType:
    """Parse ``(name, Spark SQL type)`` pairs into a schema with Spark's DDL parser."""
    if not columns:
        return T.StructType([])
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns))


class Catalog:
    """The declared tables of one target schema, keyed by table name."""

    def __init__(self, tables: dict[str, TableSpec]):
        self.tables = dict(tables)

    def __getitem__(self, name: str) -> TableSpec:
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def names(self) -> list[str]:
        return sorted(self.tables)

    @classmethod
    def from_frame(cls, spark: SparkSession, catalog: DataFrame) -> "Catalog":
        """Build specs from a column catalog.

        Expected columns: table_name, column_name, ordinal, data_type, required,
        unique_group, ref_table, ref_column, default_value. Repeated rows for the
        same (table_name, column_name) are copies and count once. The catalog
        holds one row per declared column, so it is small enough to collect.
        """
        rows = (
            catalog.select(
                "table_name", "column_name", "ordinal", "data_type", "required",
                "unique_group", "ref_table", "ref_column", "default_value",
            )
            .dropDuplicates(["table_name", "column_name"])
            .collect()
        )
        by_table: dict[str, list] = {}
        for r in rows:
            by_table.setdefault(r.table_name, []).append(r)
        tables: dict[str, TableSpec] = {}
        for name, cols in by_table.items():
            cols.sort(key=lambda r: r.ordinal)
            schema = parse_types([(r.column_name, r.data_type) for r in cols])
            unique: dict[str, list[str]] = {}
            for r in cols:
                if r.unique_group is not None:
                    unique.setdefault(r.unique_group, []).append(r.column_name)
            tables[name] = TableSpec(
                name=name,
                schema=schema,
                required=tuple(r.column_name for r in cols if r.required),
                unique_keys={g: tuple(c) for g, c in unique.items()},
                foreign_keys=tuple(
                    ForeignKey(r.column_name, r.ref_table, r.ref_column or "t_id")
                    for r in cols if r.ref_table is not None
                ),
                defaults={r.column_name: r.default_value for r in cols if r.default_value is not None},
                id_col="t_id" if any(r.column_name == "t_id" for r in cols) else None,
            )
        return cls(tables)

    def edges(self, include_self: bool = False) -> list[tuple[str, str, str]]:
        """``(table, column, referenced table)`` for every declared reference."""
        out = []
        for spec in self.tables.values():
            for fk in spec.foreign_keys:
                if include_self or fk.ref_table != spec.name:
                    out.append((spec.name, fk.column, fk.ref_table))
        return out
