"""What every batch of an upsert changed, kept beside the table.

A row per accepted batch and target row that it inserted or changed: ``batch_no``,
``before`` (NULL for an inserted row) and ``after``. Applied in batch order, the
changes turn the table before a load into the one after it; taken back in reverse,
they restore the table before any batch. Neither needs an old copy of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.functions.expressions import differs
from tableload.plans.batch_upsert import BATCH, BEFORE
from tableload.plans.target import TargetSchema
from tableload.spec import TableSpec


def table_name(job: str) -> str:
    return f"_changes_{job}"


def changed_columns(columns: Sequence[str], before: str = "before", after: str = "after") -> Column:
    """The names of the columns whose value changed, in the given order; none for an inserted row."""
    names = F.array(*[F.when(differs(F.col(f"{before}.{c}"), F.col(f"{after}.{c}")), F.lit(c)) for c in columns])
    return F.when(F.col(before).isNull(), F.array().cast("array<string>")).otherwise(F.filter(names, lambda c: c.isNotNull()))


def from_settled(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The changes among settled rows; those that a batch matched but left as they were are none."""
    out = rows.select(F.col(BATCH).alias("batch_no"), F.col(BEFORE).alias("before"), F.struct(*spec.columns).alias("after"))
    return out.filter(F.col("before").isNull() | (F.size(changed_columns(spec.columns)) > 0))


def recorded(schema: TargetSchema, job: str, table: str) -> DataFrame:
    """All changes that ``job`` recorded for ``table``."""
    state = schema.state()
    if table_name(job) in state.tables:
        return schema.store.read(table_name(job), state)
    return none_of(schema.spark, schema.catalog[table].schema)


def none_of(spark: SparkSession, row: T.StructType) -> DataFrame:
    """No changes, of a table with the schema ``row``."""
    return spark.createDataFrame([], f"batch_no bigint, before {row.simpleString()}, after {row.simpleString()}")


def as_rows(changes: DataFrame) -> DataFrame:
    """Each change as ``batch_no``, 'inserted' or 'updated', the changed columns' names, and the row after it."""
    columns = changes.schema["after"].dataType.names
    kind = F.when(F.col("before").isNull(), "inserted").otherwise("updated")
    return changes.select("batch_no", kind.alias("change"), changed_columns(columns).alias("changed_columns"), "after.*")


def net_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One change (``before``, ``after``) per row of the table, from its first change to its last.

    ``keys`` tell the rows apart and are the same before and after a change.
    """
    first, last = F.min_by(F.struct("before"), "batch_no"), F.max_by("after", "batch_no")
    per_row = changes.groupBy(*[F.col(f"after.{k}").alias(f"_key_{k}") for k in keys]).agg(first.alias("_first"), last.alias("after"))
    return per_row.select("_first.before", "after")


def between(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of two states of a table side by side as ``before`` and ``after``, paired by ``keys``; NULL without a partner."""
    old = before.select(F.struct(*before.columns).alias("before"))
    new = after.select(F.struct(*before.columns).alias("after"))
    return old.join(new, [F.col(f"before.{k}") == F.col(f"after.{k}") for k in keys], "full_outer")


def change_counts(changes: DataFrame) -> DataFrame:
    """How many of ``changes`` (``before``, ``after``) are ``inserted``, ``updated`` and ``deleted`` rows; equal ones count nowhere."""
    old, new = F.col("before").isNotNull(), F.col("after").isNotNull()
    columns = changes.schema["after"].dataType.names
    differ = reduce(or_, [differs(F.col(f"before.{c}"), F.col(f"after.{c}")) for c in columns])
    return changes.agg(F.count_if(~old).alias("inserted"), F.count_if(old & new & differ).alias("updated"), F.count_if(~new).alias("deleted"))


def _pick(changes: DataFrame, side: str, keys: Sequence[str], first: bool) -> tuple[DataFrame, DataFrame]:
    """(keys touched, rows to put in their place): the ``side`` of each key's first or last change."""
    pick = F.min_by if first else F.max_by
    chosen = changes.groupBy(*[F.col(f"after.{k}").alias(k) for k in keys]).agg(pick(F.struct(side), "batch_no").alias("_row"))
    return chosen.select(*keys), chosen.select(f"_row.{side}").filter(F.col(side).isNotNull()).select(f"{side}.*")


def _swapped(table: DataFrame, changes: DataFrame, keys: Sequence[str], id_col: str, side: str, first: bool) -> DataFrame:
    keyed = reduce(and_, [F.col(f"after.{k}").isNotNull() for k in keys])
    touched, rows = _pick(changes.filter(keyed), side, keys, first)
    kept = table.join(touched, list(keys), "left_anti").select(*table.columns)
    # Rows without a key are inserted and never matched again; their ids tell them apart.
    loose = changes.filter(~keyed)
    kept = kept.join(loose.select(f"after.{id_col}"), id_col, "left_anti").select(*table.columns).unionByName(rows)
    return kept if side == "before" else kept.unionByName(loose.select("after.*"))


def apply_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str], id_col: str = "t_id") -> DataFrame:
    """``table`` after ``changes``."""
    return _swapped(table, changes, keys, id_col, "after", first=False)


def take_back(table: DataFrame, changes: DataFrame, keys: Sequence[str], id_col: str = "t_id") -> DataFrame:
    """``table`` as it was before ``changes``, which are its last ones: inserted rows go, overwritten values return."""
    return _swapped(table, changes, keys, id_col, "before", first=True)


def restore_before(schema: TargetSchema, table: str, job: str, keys: Sequence[str], batch: int) -> None:
    """Put ``table`` back to its state just before ``job`` merged ``batch``, in one commit.

    Readings of that and later batches are forgotten, so corrected ones can be sent
    again. The id counter stays, so an id taken back is never drawn again. An unknown
    batch is an error and changes nothing; so is a table that another job has written
    since, as long as its commit comes first.
    """
    state = schema.state()
    verdicts = schema.store.read(f"_verdicts_{job}", state) if f"_verdicts_{job}" in state.tables else None
    if verdicts is None or not verdicts.filter(F.col("batch_no") == batch).limit(1).count():
        raise ValueError(f"{job} has merged no batch {batch}")
    log = recorded(schema, job, table)
    earlier = F.col("batch_no") < batch
    store, tables = schema.store, {}
    for name, rows in ((table, take_back(schema.read(table, state), log.filter(~earlier), keys, schema.catalog[table].id_col)),
                       (f"_verdicts_{job}", verdicts.filter(earlier)), (table_name(job), log.filter(earlier))):
        tables[name] = {**state.tables.get(name, store.entry(rows.schema, [])), "segments": [store.write_segment(rows, name)]}
    last = verdicts.filter(earlier).agg(F.max("batch_no")).first()[0]
    store.commit(state, tables=tables, progress={job: {"last_batch": last, "next_id": state.next_id}})
