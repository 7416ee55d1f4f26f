"""Batch-wise, all-or-nothing appends with ids from the schema's counter.

A feed arrives in numbered batches. Each batch is judged against the table as
left by the batches accepted before it and is rejected whole if any row breaks
a rule. Rather than running a job per batch, the verdicts are resolved
set-wise:

1. One pass finds, per batch, the rules broken against the stored table alone
   (NULL required columns, unknown references, keys or ids already stored) plus its
   row count and missing-id count.
2. A second pass lists which batches hold the keys and ids that occur more than once.
3. The driver walks the batches in order: a batch is accepted unless it breaks a
   rule or shares a key or id with one accepted before it. Accepted batches draw
   consecutive id ranges from a counter above every id in the schema and the feed.
4. All accepted rows are numbered and written in one job.

A summary per batch and the different lists of batches reach the driver, never rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.operators import checks
from tableload.operators.ids import MAX_ID, IdRangeError, dense_index
from tableload.spec import ForeignKey


@dataclass(frozen=True)
class AppendRules:
    """What a batch must satisfy to be appended to ``table``."""

    table: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    references: tuple[ForeignKey, ...]
    id_order: tuple[str | Column, ...]
    id_col: str = "t_id"
    batch_col: str = "batch_no"


@dataclass
class BatchVerdict:
    batch: int
    rows: int
    missing_ids: int
    broken: set[str] = field(default_factory=set)
    accepted: bool = False
    first_id: int | None = None
    digest: Decimal | None = None  # tells the batch's rows from others
    next_id: int | None = None  # the counter once the batch is settled


def reference_rule(fk: ForeignKey) -> str:
    return f"unknown:{fk.column}"


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def static_rules(feed: DataFrame, stored: DataFrame, parents: dict[str, DataFrame],
                 rules: AppendRules) -> DataFrame:
    """``(batch, rule)`` for every rule a batch breaks against ``stored`` alone."""
    b, idc, key = rules.batch_col, rules.id_col, list(rules.key)
    found: list[DataFrame] = []

    def tag(df: DataFrame, rule: str) -> None:
        found.append(df.select(F.col(b).alias("batch")).distinct().withColumn("rule", F.lit(rule)))

    if rules.required:
        tag(checks.null_violations(feed, list(rules.required)), "null_required")
    for fk in rules.references:
        # Distinct (batch, reference) pairs first: a reference held by a large
        # share of the rows shrinks to one row per batch before the anti join.
        refs = feed.filter(F.col(fk.column).isNotNull()).select(b, fk.column).distinct()
        tag(checks.orphan_rows(refs, parents[fk.column], fk.column, fk.ref_column), reference_rule(fk))
    tag(feed.filter(_not_null(key)).join(stored.select(*key), key, "left_semi"), "key_stored")
    tag(feed.filter(F.col(idc).isNotNull()).join(stored.select(idc), idc, "left_semi"), "id_taken")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def batch_summary(feed: DataFrame, rules: AppendRules) -> DataFrame:
    b, idc = rules.batch_col, rules.id_col
    return feed.groupBy(F.col(b).alias("batch")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(idc).isNull(), 1).otherwise(0)).alias("missing_ids"),
    )


def contested(claims: DataFrame, value: Sequence[str]) -> list[list]:
    """Which batches claim the same value, for every ``value`` that is taken more than once.

    ``claims`` has ``value``, ``batch`` (NULL for what is stored), ``takes`` and
    ``leaves`` (0 or 1). Returns lists of (batch, takes, leaves); values with equal lists
    share one, so a value held by many batches costs no more than their number.
    """
    value = list(value)
    wanted = claims.groupBy(*value).agg(F.sum("takes").alias("_taken")).filter("_taken > 1").select(*value)
    per_batch = claims.join(wanted, value, "left_semi").groupBy(*value, "batch").agg(
        F.least(F.sum("takes"), F.lit(2)).alias("takes"), F.max("leaves").alias("leaves"))
    held = per_batch.groupBy(*value).agg(F.sort_array(F.collect_list(F.struct("batch", "takes", "leaves"))).alias("_held"))
    return [r["_held"] for r in held.select("_held").distinct().collect()]


def _sharing(feed: DataFrame, cols: Sequence[str], batch: str) -> list[list]:
    """Who holds the non-NULL ``cols`` that occur more than once."""
    rows = feed.filter(_not_null(cols)).select(*cols, F.col(batch).alias("batch"), F.lit(1).alias("takes"), F.lit(0).alias("leaves"))
    return contested(rows, cols)


def settle(verdicts: Sequence, claims: Sequence[tuple[str, list]], counter: int) -> int:
    """Accept batches in order and lay out the ids each one draws; returns the counter after them.

    ``claims`` has, per contested value, the rule that breaks when a batch takes it from
    another row, and the (batch, takes, leaves) of :func:`contested`.
    """
    held = [0] * len(claims)
    by_batch: dict[int, list[tuple[int, int, int]]] = {}
    for i, (_, events) in enumerate(claims):
        for batch, takes, leaves in events:
            if batch is None:
                held[i] += takes
            else:
                by_batch.setdefault(batch, []).append((i, takes, leaves))
    for v in verdicts:
        own = by_batch.get(v.batch, ())
        v.broken |= {claims[i][0] for i, takes, leaves in own if takes and held[i] > leaves}
        v.accepted, v.first_id = not v.broken, None
        if not v.accepted:
            continue
        for i, takes, leaves in own:
            held[i] += takes - leaves
        if v.missing_ids:
            if counter + v.missing_ids - 1 > MAX_ID:
                raise IdRangeError(f"batch {v.batch} would draw ids past {MAX_ID}")
            v.first_id = counter
            counter += v.missing_ids
    return counter


def resolve(feed: DataFrame, stored: DataFrame, parents: dict[str, DataFrame],
            rules: AppendRules, counter: int) -> tuple[list[BatchVerdict], int]:
    """Verdicts for every batch of ``feed`` (sorted by batch) and the counter after them.

    ``counter`` must lie above every id in ``feed``.
    """
    verdicts = {r["batch"]: BatchVerdict(r["batch"], r["rows"], r["missing_ids"])
                for r in batch_summary(feed, rules).collect()}
    for r in static_rules(feed, stored, parents, rules).collect():
        verdicts[r["batch"]].broken.add(r["rule"])
    claims = []
    for cols, repeated, taken in ((rules.key, "key_repeated", "key_stored"), ([rules.id_col], "id_taken", "id_taken")):
        for events in _sharing(feed, cols, rules.batch_col):
            claims.append((taken, events))
            for batch, takes, _ in events:
                if takes > 1:
                    verdicts[batch].broken.add(repeated)
    ordered = [verdicts[b] for b in sorted(verdicts)]
    return ordered, settle(ordered, claims, counter)


def accepted_rows(spark: SparkSession, feed: DataFrame, verdicts: list[BatchVerdict],
                  rules: AppendRules, columns: Sequence[str]) -> DataFrame:
    """The accepted batches' rows with missing ids drawn from each batch's range."""
    b, idc = rules.batch_col, rules.id_col
    acc = [v for v in verdicts if v.accepted]
    if not acc:
        return feed.select(*columns).limit(0)
    acc_df = spark.createDataFrame([(v.batch,) for v in acc], f"{b} long")
    rows = feed.join(F.broadcast(acc_df), b, "left_semi")
    explicit = rows.filter(F.col(idc).isNotNull()).select(*columns)
    missing = rows.filter(F.col(idc).isNull())
    offsets, before = [], 0
    for v in acc:
        if v.missing_ids:
            offsets.append((v.batch, v.first_id - before))
            before += v.missing_ids
    if not offsets:
        return explicit
    numbered, count = dense_index(missing, [F.col(b), *[F.col(c) if isinstance(c, str) else c
                                                         for c in rules.id_order]])
    if count != before:
        raise RuntimeError(f"expected {before} rows without ids, numbered {count}")
    off_df = spark.createDataFrame(offsets, f"{b} long, _off long")
    filled = (numbered.join(F.broadcast(off_df), b)
              .withColumn(idc, (F.col("_k") + F.col("_off")).cast("long")))
    return explicit.unionByName(filled.select(*columns))
