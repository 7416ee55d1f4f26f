"""Append, replace and the NULL-preserving upsert, as DataFrame transformations.

Each function computes the next state of a target table and writes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.functions.expressions import keep_unless_null
from tableload.operators.checks import duplicate_keys
from tableload.operators.conform import conform, default_value, present_columns
from tableload.spec import TableSpec

IN_TARGET = "_in_target"
IN_SOURCE = "_in_source"
_SRC = "_src_"


class DuplicateKeyError(ValueError):
    """The incoming rows repeat a non-NULL key."""


def append_rows(target: DataFrame, source: DataFrame, spec: TableSpec,
                metadata: Iterable[str] = ()) -> DataFrame:
    """Every target row plus every source row, columns matched by name."""
    return target.select(*spec.columns).unionByName(conform(source, spec, metadata))


def replace_rows(source: DataFrame, spec: TableSpec, metadata: Iterable[str] = ()) -> DataFrame:
    """The source alone, in the target's columns and types."""
    return conform(source, spec, metadata)


def normalize_keys(spec: TableSpec, on: str | Sequence[str]) -> list[str]:
    """Key columns as the target spells them; a bare string is one column."""
    keys = [on] if isinstance(on, str) else list(on)
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    return [spec.column_field(k).name for k in keys]


def normalize_keep(spec: TableSpec, keep: Iterable[str], incoming: Sequence[str],
                   keys: Sequence[str]) -> set[str]:
    """Kept column names matched without regard to case; unknown names are ignored."""
    lowered = {k.lower() for k in keep}
    kept = {c for c in incoming if c.lower() in lowered}
    if incoming and kept >= set(incoming):
        raise ValueError("every incoming column is kept, so a match would change nothing")
    return kept


def merge_frames(target: DataFrame, incoming: DataFrame, spec: TableSpec, keys: Sequence[str],
                 kept: set[str] = frozenset(), carry: Sequence[str] = (),
                 small_incoming: bool = False) -> DataFrame:
    """Merge already-conformed ``incoming`` rows into ``target`` on ``keys``.

    ``incoming`` holds a subset of the target's columns (already cast) plus the
    ``carry`` columns. The result has the target's columns, then ``carry``, then
    the markers ``_in_target`` and ``_in_source``. Keys compare with ``=``, so a
    NULL key part never matches and such a row is inserted.

    With ``small_incoming`` (the caller has checked the incoming row count) the
    target is never shuffled: matched rows come from a left join against the
    broadcast incoming side and new rows from an anti join against the broadcast
    set of matched keys. Otherwise both sides shuffle once on the key for a full
    outer join.
    """
    present = [c for c in spec.columns if c in incoming.columns]
    src = incoming.select(
        *[F.col(c).alias(_SRC + c) for c in present],
        *[F.col(c) for c in carry],
        F.lit(True).alias(IN_SOURCE),
    )
    tgt = target.select(*spec.columns).withColumn(IN_TARGET, F.lit(True))
    cond = [tgt[k] == src[_SRC + k] for k in keys]

    if small_incoming:
        updated = tgt.join(F.broadcast(src), cond, "left")
        matched_keys = (
            tgt.select(*keys)
            .join(F.broadcast(src.select(*[_SRC + k for k in keys])),
                  [tgt[k] == F.col(_SRC + k) for k in keys], "left_semi")
            .select(*[F.col(k).alias(_SRC + k) for k in keys])
        )
        new_rows = src.join(F.broadcast(matched_keys.distinct()), [_SRC + k for k in keys], "left_anti")
        for c in spec.columns:
            new_rows = new_rows.withColumn(c, F.lit(None).cast(spec.column_field(c).dataType))
        new_rows = new_rows.withColumn(IN_TARGET, F.lit(None).cast("boolean"))
        joined = updated.unionByName(new_rows.select(*updated.columns))
    else:
        # Rows with a NULL key match nothing; in the join they would all land in one task.
        tgt_keyed = reduce(and_, [F.col(k).isNotNull() for k in keys])
        src_keyed = reduce(and_, [F.col(_SRC + k).isNotNull() for k in keys])
        joined = tgt.filter(tgt_keyed).join(src.filter(src_keyed), cond, "full_outer")
        joined = (joined.unionByName(tgt.filter(~tgt_keyed), allowMissingColumns=True)
                  .unionByName(src.filter(~src_keyed), allowMissingColumns=True))

    in_t = F.coalesce(F.col(IN_TARGET), F.lit(False))
    in_s = F.coalesce(F.col(IN_SOURCE), F.lit(False))
    cols: list[Column] = []
    for c in spec.columns:
        t, s = F.col(c), F.col(_SRC + c)
        if c in keys:
            expr = F.when(in_t, t).otherwise(s)
        elif c in present and c in kept:
            expr = F.when(in_t, t).otherwise(s)
        elif c in present:
            expr = keep_unless_null(s, t)
        else:
            expr = F.when(in_t, t).otherwise(default_value(spec, c))
        cols.append(expr.alias(c))
    return joined.select(*cols, *[F.col(c) for c in carry],
                         in_t.alias(IN_TARGET), in_s.alias(IN_SOURCE))


def upsert(target: DataFrame, source: DataFrame, spec: TableSpec, on: str | Sequence[str],
           keep: Iterable[str] = (), metadata: Iterable[str] = (),
           small_incoming: bool = False, check: bool = True) -> DataFrame:
    """Insert new keys; on a match each source column takes the incoming value
    unless that is NULL. Columns in ``keep`` are written on insert and never
    changed on a match, even when the stored value is NULL. Columns the source
    lacks keep their stored value, or take their default on insert.

    Two source rows with the same non-NULL key are an error (checked with one
    aggregation when ``check``).
    """
    keys = normalize_keys(spec, on)
    incoming = present_columns(source, spec, metadata)
    missing = [k for k in keys if k not in incoming.columns]
    if missing:
        raise ValueError(f"the source lacks key column(s) {missing}")
    kept = normalize_keep(spec, keep, incoming.columns, keys)
    if check:
        repeated = duplicate_keys(incoming, keys).limit(1).collect()
        if repeated:
            raise DuplicateKeyError(f"{spec.name}: the source repeats key {repeated[0].asDict()}")
    merged = merge_frames(target, incoming, spec, keys, kept, small_incoming=small_incoming)
    return merged.select(*spec.columns)


def upsert_keep(target: DataFrame, source: DataFrame, spec: TableSpec, on: str | Sequence[str],
                keep: Iterable[str], metadata: Iterable[str] = (), small_incoming: bool = False) -> DataFrame:
    """The upsert with ``keep`` columns written on insert only and never changed on a match."""
    return upsert(target, source, spec, on, keep=keep, metadata=metadata, small_incoming=small_incoming)
