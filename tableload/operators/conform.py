"""Conform a source frame to a target table's columns, order and types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.functions.expressions import assign_cast
from tableload.spec import TableSpec


class UnknownColumnError(ValueError):
    """The source has a column the target does not declare."""


def match_columns(source: DataFrame, spec: TableSpec,
                  metadata: Iterable[str] = ()) -> dict[str, str]:
    """Map each target column present in ``source`` to the source's column name.

    Names match without regard to case. Columns listed in ``metadata`` are load
    bookkeeping and are ignored; any other source column the target lacks is an
    error naming it.
    """
    meta = {m.lower() for m in metadata}
    targets = {c.lower(): c for c in spec.columns}
    found: dict[str, str] = {}
    unknown = []
    for name in source.columns:
        low = name.lower()
        if low in targets:
            if targets[low] in found:
                raise UnknownColumnError(f"{spec.name}: column {name!r} appears twice")
            found[targets[low]] = name
        elif low not in meta:
            unknown.append(name)
    if unknown:
        raise UnknownColumnError(f"{spec.name} has no column(s): {', '.join(unknown)}")
    return found


def default_value(spec: TableSpec, column: str) -> Column:
    """The declared default of ``column`` cast to its type, else a typed NULL."""
    dtype = spec.column_field(column).dataType
    literal = spec.defaults.get(column)
    if literal is None:
        return F.lit(None).cast(dtype)
    return F.expr(literal).cast(dtype)


def conformed_columns(source: DataFrame, spec: TableSpec, metadata: Iterable[str] = (),
                      fill_defaults: bool = True) -> list[Column]:
    """Target-ordered column expressions over ``source``.

    A column present in the source keeps its value, NULL included; an absent one
    takes its default (when ``fill_defaults``) or NULL.
    """
    found = match_columns(source, spec, metadata)
    types = {f.name: f.dataType for f in source.schema.fields}
    out = []
    for f in spec.schema.fields:
        if f.name in found:
            src = found[f.name]
            out.append(assign_cast(F.col(f"`{src}`"), types[src], f.dataType, f.name).alias(f.name))
        elif fill_defaults:
            out.append(default_value(spec, f.name).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return out


def conform(source: DataFrame, spec: TableSpec, metadata: Iterable[str] = (),
            carry: Iterable[str] = ()) -> DataFrame:
    """One row per source row in the target's column order and types.

    ``carry`` names metadata columns to keep after the target's columns (for
    example a batch number the loader still needs); they are never written.
    """
    carry = list(carry)
    cols = conformed_columns(source, spec, list(metadata) + carry)
    return source.select(*cols, *[F.col(f"`{c}`") for c in carry])


def present_columns(source: DataFrame, spec: TableSpec, metadata: Iterable[str] = (),
                    carry: Iterable[str] = ()) -> DataFrame:
    """Only the target columns the source has, cast to the target's types.

    This is the incoming side of an upsert: defaults belong to inserted rows
    only, so they are applied after the merge rather than here.
    """
    carry = list(carry)
    found = match_columns(source, spec, list(metadata) + carry)
    types = {f.name: f.dataType for f in source.schema.fields}
    cols = [
        assign_cast(F.col(f"`{found[f.name]}`"), types[found[f.name]], f.dataType, f.name).alias(f.name)
        for f in spec.schema.fields if f.name in found
    ]
    return source.select(*cols, *[F.col(f"`{c}`") for c in carry])
