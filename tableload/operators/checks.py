"""Load checks: each returns the offending rows, so a loader can refuse a load
before anything is written.

Spark accepts NULLs in NOT NULL columns, repeated keys and dangling references
silently, so these rules run as their own actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_columns(required: Sequence[str]) -> Column:
    """Array of the names of the NULL columns among ``required``, in that order."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return F.filter(flags, lambda x: x.isNotNull())


def null_violations(df: DataFrame, required: Sequence[str], with_names: str | None = None) -> DataFrame:
    """Rows with NULL in a required column (NaN and empty strings are values).

    With ``with_names``, a column of that name lists the NULL required columns.
    """
    if not required:
        return df.limit(0)
    out = df.filter(F.greatest(*[F.col(c).isNull() for c in required]) if len(required) > 1
                    else F.col(required[0]).isNull())
    if with_names:
        out = out.withColumn(with_names, null_columns(required))
    return out


def duplicate_keys(df: DataFrame, key: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Keys occurring in more than one row, with their row counts.

    Keys containing NULL are exempt. The count is a partial aggregation, so a
    key held by a large share of the rows costs no more than any other.
    """
    key = list(key)
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.filter(not_null)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str | Sequence[str],
                parent_key: str | Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    Only the parent's key columns are read, so Parquet scans prune the rest.
    """
    fk = [fk] if isinstance(fk, str) else list(fk)
    pk = fk if parent_key is None else ([parent_key] if isinstance(parent_key, str) else list(parent_key))
    keys = parent.select(*[F.col(p).alias(f"_pk{i}") for i, p in enumerate(pk)])
    not_null = F.lit(True)
    for c in fk:
        not_null = not_null & F.col(c).isNotNull()
    cond = [child[c] == keys[f"_pk{i}"] for i, c in enumerate(fk)]
    return child.filter(not_null).join(keys, cond, "left_anti")


def any_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row; reads no more than one."""
    return len(df.limit(1).collect()) > 0
