"""Batch-wise upserts settled in a few passes instead of one job per batch.

A batch-wise upsert judges each batch against the table left by the batches
accepted before it. A single batch is merged and checked in one pass. Several are
chained per key (:func:`chained`), so that their number adds no passes. Ids are
drawn above every id in the schema and the feed, so a drawn id never meets a
supplied one.

The result holds the rows of accepted batches as each batch left them, and on
request as it found them. The table after the batches follows from these rows and
the stored ones, and so does what every batch changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.operators import checks
from tableload.operators.conform import default_value
from tableload.operators.ids import dense_index
from tableload.plans.batch_append import contested, reference_rule, settle
from tableload.spec import ForeignKey, TableSpec

#: Of incoming rows: the number of their batch. Of settled ones also the row before the batch.
BATCH, BEFORE = "_batch", "_before"


@dataclass
class UpsertVerdict:
    batch: int
    rows: int
    matched: int
    inserted: int
    missing_ids: int
    broken: set[str] = field(default_factory=set)
    accepted: bool = False
    first_id: int | None = None


@dataclass
class Settled:
    """A verdict per batch, the counter after them, and the rows of accepted batches as each batch left them.

    ``rows`` has the target's columns, ``_batch``, ``_matched`` and, where asked for,
    ``_before``: the row as the batch found it, NULL for an inserted one.
    """

    verdicts: list[UpsertVerdict]
    next_id: int
    rows: DataFrame
    keys_recur: bool


@dataclass(frozen=True)
class UpsertTarget:
    """The stored table that batches merge into.

    ``stored`` may be the part of the table that the batches can match; ``owners``
    then has the ids and keys of the whole.
    """

    spec: TableSpec
    keys: tuple[str, ...]
    kept: frozenset[str]
    stored: DataFrame
    parents: dict[str, DataFrame]
    references: tuple[ForeignKey, ...]
    required: tuple[str, ...]
    owners: DataFrame | None = None

    def ids(self) -> DataFrame:
        return (self.stored if self.owners is None else self.owners).select(self.spec.id_col, *self.keys)


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(and_, [F.col(c).isNotNull() for c in cols], F.lit(True))


def any_null(cols: Sequence[str]) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in cols], F.lit(False))


def independent(incoming: DataFrame, target: UpsertTarget) -> bool:
    """True when no key occurs in more than one batch."""
    keys = list(target.keys)
    spans = incoming.filter(_all_not_null(keys)).groupBy(*keys).agg(F.min(BATCH).alias("_first"), F.max(BATCH).alias("_last"))
    return not checks.any_rows(spans.filter("_first < _last"))


def of_batches(rows: DataFrame, batches: Sequence[int]) -> DataFrame:
    """The ``rows`` of the given batches."""
    listed = rows.sparkSession.createDataFrame([(b,) for b in batches], f"{BATCH} long")
    return rows.join(F.broadcast(listed), BATCH, "left_semi").select(*rows.columns)


def merge_all(incoming: DataFrame, target: UpsertTarget, capture: bool = False) -> DataFrame:
    """Every incoming row merged with the stored row of its key (one shuffle join).

    Adds ``_matched`` and ``_row`` (a per-row tag) to the target's columns and those
    that ``incoming`` carries along."""
    spec, keys = target.spec, target.keys
    present = [c for c in spec.columns if c in incoming.columns]
    carry = [c for c in incoming.columns if c not in present]
    src = incoming.select(*[F.col(c).alias(f"_in_{c}") for c in present], *carry,
                          F.monotonically_increasing_id().alias("_row"))
    tgt = target.stored.select(*[F.col(c).alias(f"_st_{c}") for c in spec.columns]).withColumn("_hit", F.lit(True))
    joined = src.join(tgt, [src[f"_in_{k}"] == tgt[f"_st_{k}"] for k in keys], "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in spec.columns:
        s = F.col(f"_st_{c}")
        if c in keys:
            expr = F.col(f"_in_{c}")
        elif c in present and c in target.kept:
            expr = F.when(matched, s).otherwise(F.col(f"_in_{c}"))
        elif c in present:
            expr = F.when(matched, F.coalesce(F.col(f"_in_{c}"), s)).otherwise(F.col(f"_in_{c}"))
        else:
            expr = F.when(matched, s).otherwise(default_value(spec, c))
        cols.append(expr.alias(c))
    if capture:
        cols.append(F.when(matched, F.struct(*[F.col(f"_st_{c}").alias(c) for c in spec.columns])).alias(BEFORE))
    return joined.select(*cols, *carry, matched.alias("_matched"), "_row")


def static_verdicts(merged: DataFrame, target: UpsertTarget, alone: bool) -> dict[int, UpsertVerdict]:
    """Per batch: counts and the rules its merged rows break against the stored table.

    A batch that is ``alone`` may move stored rows to other ids; the ids they leave are free.
    """
    spec, keys = target.spec, list(target.keys)
    idc = spec.id_col
    unknown_refs = []
    for fk in target.references:
        # Distinct (batch, reference) pairs first, so a reference held by a
        # large share of the rows is one row per batch in the anti join.
        pairs = merged.filter(F.col(fk.column).isNotNull()).select(BATCH, fk.column).distinct()
        unknown_refs.append((reference_rule(fk),
                             checks.orphan_rows(pairs, target.parents[fk.column], fk.column, fk.ref_column)
                             .select(BATCH).distinct()))
    owners = target.ids()
    if alone:
        owners = owners.join(merged.filter("_matched").select(*keys).distinct(), keys, "left_anti")
    owners = owners.select(F.col(idc).alias("_owner_id"), *[F.col(k).alias(f"_owner_{k}") for k in keys])
    flagged = merged.join(owners, merged[idc] == owners["_owner_id"], "left")
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_owner_{k}")) for k in keys])
    per_batch = flagged.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("_matched").cast("long")).alias("matched"),
        F.sum((~F.col("_matched") & F.col(idc).isNull()).cast("long")).alias("missing"),
        F.max(any_null(target.required)).alias("null_required"),
        F.max(F.col("_owner_id").isNotNull() & ~(same_key & F.col("_matched"))).alias("id_taken"),
    )
    # A stored row counts once even when a repeated key matched it twice.
    identity = F.when(F.col("_matched"), F.to_json(F.struct(*keys))).otherwise(F.col("_row").cast("string"))
    twice_id = (merged.filter(F.col(idc).isNotNull()).groupBy(BATCH, idc)
                .agg(F.countDistinct(identity).alias("n")).filter(F.col("n") > 1).select(BATCH).distinct())
    twice_key = checks.duplicate_keys(merged, [BATCH, *keys]).select(BATCH).distinct()
    out: dict[int, UpsertVerdict] = {}
    for r in per_batch.collect():
        broken = {rule for rule in ("null_required", "id_taken") if r[rule]}
        out[r[BATCH]] = UpsertVerdict(r[BATCH], r["rows"], r["matched"], r["rows"] - r["matched"], r["missing"], broken)
    for rule, batches in [("id_taken", twice_id), ("key_repeated", twice_key), *unknown_refs]:
        for r in batches.collect():
            out[r[BATCH]].broken.add(rule)
    return out


def accepted_rows(spark: SparkSession, merged: DataFrame, spec: TableSpec, verdicts: list[UpsertVerdict],
                  id_order: Sequence[Column], keys_recur: bool) -> DataFrame:
    """The merged rows of accepted batches, with missing ids drawn from each batch's range."""
    idc = spec.id_col
    accepted = [v for v in verdicts if v.accepted]
    rows = of_batches(merged, [v.batch for v in accepted])
    offsets, before = [], 0
    for v in accepted:
        if v.missing_ids:
            offsets.append((v.batch, v.first_id - before))
            before += v.missing_ids
    if not offsets:
        return rows
    draws = ~F.col("_matched") & F.col(idc).isNull()
    numbered, count = dense_index(rows.filter(draws), [F.col(BATCH), *id_order])
    if count != before:
        raise RuntimeError(f"expected {before} rows without ids, numbered {count}")
    off = spark.createDataFrame(offsets, f"{BATCH} long, _off long")
    drawn = numbered.join(F.broadcast(off), BATCH).withColumn(idc, (F.col("_k") + F.col("_off")).cast("long")).select(*rows.columns)
    others = rows.filter(~draws)
    if not keys_recur:
        return others.unionByName(drawn)
    # Later batches meet rows that were created without an id; both states show the id drawn then.
    lacks = F.col(idc).isNull()
    if BEFORE in rows.columns:
        lacks = lacks | (F.col(BEFORE).isNotNull() & F.col(f"{BEFORE}.{idc}").isNull())
    made = drawn.select(F.col("_row").alias("_made_row"), F.col(idc).alias("_made_id"))
    later = others.filter(lacks).join(made, F.col("_origin") == F.col("_made_row"), "left").withColumn(idc, F.coalesce(idc, "_made_id"))
    if BEFORE in rows.columns:
        filled = F.col(BEFORE).withField(idc, F.coalesce(F.col(f"{BEFORE}.{idc}"), F.col("_made_id")))
        later = later.withColumn(BEFORE, F.when(F.col(BEFORE).isNotNull(), filled))
    return others.filter(~lacks).unionByName(later.select(*rows.columns)).unionByName(drawn)


def table_after(stored: DataFrame, settled: Settled, spec: TableSpec, keys: Sequence[str]) -> DataFrame:
    """``stored`` with every key that accepted batches touched as the last of them left it."""
    keys, cols, rows = list(keys), spec.columns, settled.rows
    if not any(v.accepted for v in settled.verdicts):
        return stored.select(*cols)
    keyed = _all_not_null(keys)
    touched = rows.filter(keyed if settled.keys_recur else F.col("_matched")).select(*keys).distinct()
    untouched = stored.join(touched, [stored[k] == touched[k] for k in keys], "left_anti").select(*cols)
    if settled.keys_recur:
        others = [c for c in cols if c not in keys]
        latest = rows.filter(keyed).groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("_s")).select(*keys, "_s.*")
        rows = latest.select(*cols).unionByName(rows.filter(~keyed).select(*cols))
    return untouched.unionByName(rows.select(*cols))


def settle_upsert(spark: SparkSession, incoming: DataFrame, target: UpsertTarget, counter: int,
                  id_order: Sequence[Column], alone: bool = False, capture: bool = False) -> Settled | None:
    """Judge the batches of ``incoming`` and merge the accepted ones; writes nothing.

    ``incoming`` has columns of the target, ``_batch`` and whatever ``id_order`` needs;
    ``alone`` says that it is a single batch. ``counter`` lies above every id in the
    schema and the feed. Returns None where several batches would have to be applied
    one at a time.
    """
    if not alone:
        return chained(spark, incoming, target, counter, id_order, capture)
    # About ten steps read the merged rows; the join runs once.
    merged = merge_all(incoming, target, capture).checkpoint()
    by_batch = static_verdicts(merged, target, alone)
    verdicts = [by_batch[b] for b in sorted(by_batch)]
    end = settle(verdicts, [], counter)
    return Settled(verdicts, end, accepted_rows(spark, merged, target.spec, verdicts, id_order, False), False)


def chained(spark: SparkSession, incoming: DataFrame, target: UpsertTarget, counter: int, id_order: Sequence[Column],
            capture: bool = False) -> Settled | None:
    """Settle any number of batches without applying them one at a time.

    Each key's rows are chained in batch order with windows: a row sees the
    stored row and the rows of earlier accepted batches, takes the latest
    non-NULL value of each updatable column and the first (creating) row's
    value of each kept or absent column. The driver then walks the per-batch
    flags and the ids that several rows claim, each with the batches in which a
    row takes or leaves it; when its accepted set differs from the one assumed,
    the pass repeats with the new set. Each pass fixes at least the earliest
    batch that changed, so it ends. A key's rows are no more than the batches, as
    a batch that repeats a key is rejected. The stored table is read once for the
    rows and ids that the batches can meet; passes work on these and the feed.
    """
    spec, stored, kept = target.spec, target.stored, target.kept
    idc = spec.id_col
    keys = list(target.keys)
    present = [c for c in spec.columns if c in incoming.columns]
    carry = [c for c in incoming.columns if c not in present and c != BATCH]
    keyed = _all_not_null(keys)
    # Checkpointed, so that every pass sees the same row tags.
    feed = incoming.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    batches = sorted(r[0] for r in feed.select(BATCH).distinct().collect())
    before_all = batches[0] - 1
    keys_recur = not independent(feed, target)
    stored_hit = stored.join(feed.filter(keyed).select(*keys).distinct(), keys, "left_semi").select(*spec.columns).checkpoint()
    supplied = feed.filter(F.col(idc).isNotNull()).select(idc).distinct() if idc in present else feed.select(F.lit(None).cast("long").alias(idc)).limit(0)
    held_ids = target.ids().join(supplied, idc, "left_semi").select(idc).distinct().checkpoint()

    def value(c: str) -> Column:
        return F.col(c) if c in present else default_value(spec, c)

    cols = spec.columns
    feed_el = feed.select(*[value(c).alias(f"_v_{c}") for c in cols], *carry, "_row", BATCH, F.lit(False).alias("_stored"))
    stored_el = stored_hit.select(*[F.col(c).alias(f"_v_{c}") for c in cols],
                                  *[F.lit(None).alias(c) for c in carry],
                                  F.lit(None).cast("long").alias("_row"),
                                  F.lit(before_all).cast("long").alias(BATCH), F.lit(True).alias("_stored"))
    stored_el = stored_el.select(*feed_el.columns)
    chain = feed_el.filter(_all_not_null([f"_v_{k}" for k in keys])).unionByName(stored_el)
    loose = feed_el.filter(~_all_not_null([f"_v_{k}" for k in keys]))

    def unknown_references(rows: DataFrame, columns: Sequence[ForeignKey]) -> list[DataFrame]:
        found = []
        for fk in columns:
            pairs = rows.filter(F.col(fk.column).isNotNull()).select(BATCH, fk.column).distinct()
            found.append(checks.orphan_rows(pairs, target.parents[fk.column], fk.column, fk.ref_column)
                         .select(BATCH).distinct().withColumn("_rule", F.lit(reference_rule(fk))))
        return found

    def repeated_keys(rows: DataFrame) -> DataFrame:
        return checks.duplicate_keys(rows, [BATCH, *keys]).select(BATCH).distinct().withColumn("_rule", F.lit("key_repeated"))

    def merged_rows(accepted: list[int]) -> DataFrame:
        listed = spark.createDataFrame([(b, True) for b in accepted], f"{BATCH} long, _accepted boolean")
        acc = F.col("_stored") | F.coalesce("_accepted", F.lit(False))
        w = Window.partitionBy(*[f"_v_{k}" for k in keys]).orderBy(BATCH).rangeBetween(Window.unboundedPreceding, -1)
        creator = F.first(F.when(acc, F.struct(*[F.col(f"_v_{c}").alias(c) for c in cols], F.col("_row").alias("_row"))),
                          ignorenulls=True).over(w)
        latest = [F.last(F.when(acc, F.col(f"_v_{c}")), ignorenulls=True).over(w).alias(f"_prior_{c}")
                  for c in present if c not in keys and c not in kept]
        rows = chain.join(F.broadcast(listed), BATCH, "left").select("*", creator.alias("_creator"), *latest).filter(~F.col("_stored"))
        matched = F.col("_creator").isNotNull()
        out, found = [], {}
        for c in cols:
            v = F.col(f"_v_{c}")
            if c in keys:
                e = prior = v
            elif c in present and c not in kept:
                prior = F.col(f"_prior_{c}")
                e = F.when(matched, F.coalesce(v, prior)).otherwise(v)
            else:
                prior = F.col(f"_creator.{c}")
                e = F.when(matched, prior).otherwise(v)
            out.append(e.alias(c))
            found[c] = prior.alias(c)
        as_found = [F.when(matched, F.struct(*found.values())).alias(BEFORE)] if capture else []
        none_found = [F.lit(None).cast(spec.schema).alias(BEFORE)] if capture else []
        keyed_rows = rows.select(*out, *carry, "_row", BATCH, matched.alias("_matched"),
                                 F.when(matched, F.col("_creator._row")).otherwise(F.col("_row")).alias("_origin"),
                                 F.when(matched, found[idc]).alias("_left_id"), *as_found)
        loose_rows = loose.select(*[F.col(f"_v_{c}").alias(c) for c in cols], *carry, "_row", BATCH,
                                  F.lit(False).alias("_matched"), F.col("_row").alias("_origin"),
                                  F.lit(None).cast("long").alias("_left_id"), *none_found)
        return keyed_rows.unionByName(loose_rows)

    def flags(merged: DataFrame) -> dict[int, UpsertVerdict]:
        per = merged.groupBy(BATCH).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("_matched").cast("long")).alias("matched"),
            F.sum((~F.col("_matched") & F.col(idc).isNull()).cast("long")).alias("missing"),
            F.max(any_null(target.required)).alias("null_required"))
        out = {r[BATCH]: UpsertVerdict(r[BATCH], r["rows"], r["matched"], r["rows"] - r["matched"], r["missing"],
                                       {"null_required"} if r["null_required"] else set()) for r in per.collect()}
        identity = F.when(F.col("_matched"), F.to_json(F.struct(*keys))).otherwise(F.col("_row").cast("string"))
        twice = checks.duplicate_keys(merged, [BATCH, idc]).select(BATCH, idc)
        found = [*unknown_references(merged, target.references), repeated_keys(merged),
                 merged.join(twice, [BATCH, idc], "left_semi").groupBy(BATCH, idc).agg(F.countDistinct(identity).alias("_n"))
                 .filter(F.col("_n") > 1).select(BATCH).distinct().withColumn("_rule", F.lit("id_taken"))]
        for r in reduce(DataFrame.unionByName, found).collect():
            out[r[BATCH]].broken.add(r["_rule"])
        return out

    def id_claims(merged: DataFrame) -> list[tuple[str, list]]:
        """The ids that rows take and leave, where more than one wants them."""
        moves = merged.filter(~F.col(idc).eqNullSafe(F.col("_left_id")))
        one, none = F.lit(1), F.lit(0)
        events = (moves.select(idc, F.col(BATCH).alias("batch"), one.alias("takes"), none.alias("leaves"))
                  .unionByName(moves.select(F.col("_left_id").alias(idc), F.col(BATCH).alias("batch"), none.alias("takes"), one.alias("leaves")))
                  .filter(F.col(idc).isNotNull())
                  .unionByName(held_ids.select(idc, F.lit(None).cast("long").alias("batch"), one.alias("takes"), none.alias("leaves"))))
        return [("id_taken", held) for held in contested(events, [idc])]

    # Batches that no earlier ones can save are left out from the start, which spares passes.
    given = [fk for fk in target.references if fk.column not in kept]
    hopeless = {r[BATCH] for r in reduce(DataFrame.unionByName, [repeated_keys(feed), *unknown_references(feed, given)]).collect()}
    accepted = [b for b in batches if b not in hopeless]
    for _ in range(len(batches) + 1):
        # One pass feeds several aggregations: checkpoint it (adaptive execution
        # picks its partition count, and a lost executor costs no recomputation).
        merged = merged_rows(accepted).checkpoint(eager=True)
        per = flags(merged)
        verdicts = [per[b] for b in sorted(per)]
        end = settle(verdicts, id_claims(merged), counter)
        now = [v.batch for v in verdicts if v.accepted]
        if now == accepted:
            break
        accepted = now
    else:
        return None
    return Settled(verdicts, end, accepted_rows(spark, merged, spec, verdicts, id_order, keys_recur), keys_recur)
