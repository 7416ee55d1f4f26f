"""Foreign-key graph of a target schema: dependents, load order and the
table-level cascade clear.

The graph comes from the declared catalog, one edge per referencing column, so
it is metadata-sized. It is walked on the driver; the tables themselves are
only ever emptied with ``limit(0)``, which Catalyst folds into an empty
relation without a scan and which keeps column names and types.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.operators import checks
from tableload.spec import Catalog


def _parents(catalog: Catalog) -> dict[str, set[str]]:
    """table -> tables it references, self-references left out."""
    out: dict[str, set[str]] = {t: set() for t in catalog.names()}
    for child, _, parent in catalog.edges():
        out.setdefault(child, set()).add(parent)
        out.setdefault(parent, set())
    return out


def _children(catalog: Catalog) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {t: set() for t in catalog.names()}
    for child, _, parent in catalog.edges():
        out.setdefault(parent, set()).add(child)
        out.setdefault(child, set())
    return out


def dependents(catalog: Catalog, root: str) -> dict[str, int]:
    """Tables that reference ``root`` directly or through others, with the fewest
    references on a path to it. Cycles end; the root itself appears only when a
    cycle through other tables leads back to it."""
    children = _children(catalog)
    depth: dict[str, int] = {}
    queue = deque([(root, 0)])
    while queue:
        table, d = queue.popleft()
        for child in sorted(children.get(table, ())):
            if child not in depth:
                depth[child] = d + 1
                queue.append((child, d + 1))
    return depth


def closure(catalog: Catalog, roots: Iterable[str]) -> set[str]:
    """The roots and every table depending on any of them."""
    out = set(roots)
    for r in list(out):
        out |= set(dependents(catalog, r))
    return out


def foreign_key_closure(spark: SparkSession, catalog: Catalog, roots: Iterable[str]) -> DataFrame:
    """One row ``(root, table_name, depth)`` per table depending on a root."""
    rows = [(r, t, d) for r in sorted(set(roots)) for t, d in sorted(dependents(catalog, r).items())]
    return spark.createDataFrame(rows, "root string, table_name string, depth int")


def levels(catalog: Catalog) -> dict[str, int | None]:
    """0 for a table referencing no other table, else 1 + the largest level of the
    tables it references; NULL for tables in a cycle or depending on one."""
    parents = _parents(catalog)
    level: dict[str, int | None] = {}
    pending = set(parents)
    progress = True
    while pending and progress:
        progress = False
        for t in sorted(pending):
            if all(p in level for p in parents[t]):
                level[t] = 1 + max((level[p] for p in parents[t]), default=-1)
                pending.discard(t)
                progress = True
    for t in pending:
        level[t] = None
    return level


def load_order(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """One row ``(table_name, level)`` per declared table."""
    rows = sorted(levels(catalog).items())
    return spark.createDataFrame(rows, "table_name string, level int")


def clear_order(catalog: Catalog, tables: Iterable[str]) -> list[str]:
    """``tables`` children first: descending level, tables in cycles first of all."""
    lv = levels(catalog)
    return sorted(tables, key=lambda t: (-(lv.get(t) if lv.get(t) is not None else 10**9), t))


def clear_cascade(tables: Mapping[str, DataFrame], catalog: Catalog, roots: Iterable[str],
                  enabled: bool = True) -> tuple[dict[str, DataFrame], list[str]]:
    """Empty the roots and every table that references them, directly or not.

    This works on tables, not rows: a dependent table is emptied even where its
    references are NULL or dangle; tables without a path to a root are returned
    unchanged. Returns the new tables and the cleared names, children first.
    """
    if not enabled:
        return dict(tables), []
    cleared = clear_order(catalog, [t for t in closure(catalog, roots) if t in tables])
    out = {name: (df.limit(0) if name in cleared else df) for name, df in tables.items()}
    return out, cleared


def referencing_columns(catalog: Catalog, table: str) -> list[tuple[str, str]]:
    """``(table, column)`` of every other table's reference to ``table``."""
    return sorted((child, col) for child, col, parent in catalog.edges() if parent == table)


def remove_with_references(spark: SparkSession, catalog: Catalog, tables: Mapping[str, DataFrame],
                           seed_keys: DataFrame, seed_column: str, key_col: str = "t_id") -> DataFrame:
    """Rows to remove, as ``(table_name, t_id)``: rows whose ``seed_column`` is in
    ``seed_keys``, then every row whose non-NULL reference points at a removed row,
    repeated until nothing changes (cycles end).

    Each round joins only the rows removed in the round before against the
    referencing tables (semi-naive evaluation), and the removed sets are
    checkpointed so lineage does not grow with the number of rounds.
    """
    keys = seed_keys.select(F.col(seed_keys.columns[0]).alias("_k"))
    removed: dict[str, DataFrame] = {}
    frontier: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if seed_column in df.columns:
            hit = df.join(keys, df[seed_column] == keys["_k"], "left_semi").select(key_col).distinct().checkpoint()
        else:
            hit = df.select(key_col).limit(0)
        removed[name] = hit
        frontier[name] = hit
    edges = [(c, col, p) for c, col, p in catalog.edges(include_self=True) if c in tables and p in tables]
    while True:
        grown: dict[str, list[DataFrame]] = {}
        for child, col, parent in edges:
            if not checks.any_rows(frontier[parent]):
                continue
            ref = frontier[parent].select(F.col(key_col).alias("_r"))
            cand = (tables[child].filter(F.col(col).isNotNull())
                    .join(ref, tables[child][col] == ref["_r"], "left_semi").select(key_col)
                    .join(removed[child], key_col, "left_anti"))
            grown.setdefault(child, []).append(cand)
        new_frontier = {t: removed[t].limit(0) for t in tables}
        changed = False
        for t, parts in grown.items():
            new = parts[0]
            for p in parts[1:]:
                new = new.unionByName(p)
            new = new.distinct().checkpoint()
            if checks.any_rows(new):
                changed = True
                removed[t] = removed[t].unionByName(new).checkpoint()
                new_frontier[t] = new
        frontier = new_frontier
        if not changed:
            break
    parts = [removed[t].select(F.lit(t).alias("table_name"), F.col(key_col).cast("bigint").alias("t_id"))
             for t in sorted(tables)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
