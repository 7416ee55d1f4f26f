"""Checked, restartable loads into a target schema.

Every load writes new data folders first and publishes them with one commit
that also records the id counter and the job's progress. A stopped job is run
again with the same name: batches already recorded are skipped and anything
written but not committed is ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.operators import checks
from tableload.operators.cascade import referencing_columns
from tableload.operators.conform import conform, present_columns
from tableload.operators.ids import assign_ids, dense_index
from tableload.operators.merge import normalize_keep, normalize_keys
from tableload.plans import batch_append, batch_upsert, changes
from tableload.plans.batch_upsert import BATCH
from tableload.plans.reset import RefusedLoad
from tableload.plans.target import TargetSchema
from tableload.sources.store import ConcurrentCommitError, Store
from tableload.spec import ForeignKey, TableSpec

VERDICT_SCHEMA = ("batch_no bigint, rows bigint, matched bigint, inserted bigint, accepted boolean, "
                  "rules array<string>, digest decimal(38,0), table_name string, version bigint, next_id bigint")

#: Batches settled and committed together. Settling reads the stored table, so a feed's usual
#: batches share one pass; the limit bounds what the verdicts of very many bring to the driver.
BATCHES_A_COMMIT = 100_000


class JobStopped(RuntimeError):
    """Raised by a stop hook to simulate a job that stops part way."""


class LateRowsError(RuntimeError):
    """A feed brings rows of a batch that was already settled without them."""


@dataclass
class StopAt:
    """Stop a job after ``commits`` commits, optionally while writing the next one."""

    commits: int
    during_write: bool = False
    seen: int = 0

    def before_commit(self, write: Callable[[], str | None]) -> str | None:
        if self.seen >= self.commits:
            if self.during_write:
                write()
            raise JobStopped(f"stopped after {self.seen} commits")
        return write()

    def after_commit(self) -> None:
        self.seen += 1


VERDICTS = "_verdicts_"

#: Folder and columns of the verdicts on batches that are settled but not committed yet.
AHEAD = "_ahead_"
AHEAD_SCHEMA = ("batch_no bigint, rows bigint, missing_ids bigint, rules array<string>, first_id bigint, "
                "digest decimal(38,0), next_id bigint")


def _verdict_table(job: str) -> str:
    return VERDICTS + job


def recorded_verdicts(schema: TargetSchema, job: str) -> DataFrame:
    st = schema.state()
    name = _verdict_table(job)
    if name not in st.tables:
        return schema.spark.createDataFrame([], VERDICT_SCHEMA)
    return schema.store.read(name, st)


def recorded_loads(schema: TargetSchema) -> DataFrame:
    """Every load that ``schema`` has taken, batch by batch, in the order applied.

    A row has ``load_no`` from 1, the ``version`` that committed the load, its ``job``,
    its ``batch_no`` (NULL for a load without batches), ``tables_changed``, and the next
    free id after it. Rejected batches are left out. The record is part of the commit
    that holds the load's rows, so neither is ever there without the other.
    """
    state = schema.state()
    found = schema.spark.createDataFrame([], "version bigint, job string, batch_no bigint, tables_changed array<string>, next_id bigint")
    for name in sorted(state.tables):
        if name.startswith(VERDICTS):
            taken = schema.store.read(name, state).filter("accepted")
            found = found.unionByName(taken.select("version", F.lit(name.removeprefix(VERDICTS)).alias("job"), "batch_no",
                                                   F.array("table_name").alias("tables_changed"), "next_id"))
    numbered, _ = dense_index(found, ["version", "batch_no"])
    return numbered.select((F.col("_k") + 1).cast("long").alias("load_no"), *found.columns)


def _verdict_rows(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, VERDICT_SCHEMA)


def _counters_after(verdicts: Sequence[batch_append.BatchVerdict | batch_upsert.UpsertVerdict], end: int) -> dict[int, int]:
    """Per batch the next free id once it is settled; ``end`` is the one after the last batch."""
    drawn = {v.batch: v.missing_ids if v.accepted else 0 for v in verdicts}
    counter, out = end - sum(drawn.values()), {}
    for batch, count in drawn.items():
        counter += count
        out[batch] = counter
    return out


def next_batches(pending: DataFrame, batch_col: str, count: int) -> list[int]:
    """The lowest ``count`` batch numbers in ``pending``."""
    found = [r[0] for r in pending.select(batch_col).distinct().orderBy(batch_col).limit(count).collect()]
    if None in found:
        raise ValueError(f"rows without {batch_col} belong to no batch")
    return found


def _digests(rows: DataFrame, batch_col: str, cols: Sequence[str]) -> DataFrame:
    """Per batch, what tells its rows from others: their number and a sum of hashes of ``cols``."""
    return rows.groupBy(F.col(batch_col).alias("batch_no")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*cols).cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest"))


def _refuse_late_rows(schema: TargetSchema, rows: DataFrame, job: str, batch_col: str, cols: Sequence[str]) -> None:
    """Raise where ``rows`` has a batch that ``job`` is past but did not settle with just these rows."""
    done = schema.state().progress.get(job, {}).get("last_batch")
    if done is None:
        return
    again = _digests(rows.filter(F.col(batch_col) <= F.lit(done)), batch_col, cols)
    late = again.join(recorded_verdicts(schema, job), ["batch_no", "rows", "digest"], "left_anti").first()
    if late is not None:
        raise LateRowsError(f"{job}: batch {late['batch_no']} comes with other rows than it was settled with")


def checked_references(spec: TableSpec, columns: Sequence[str]) -> list[ForeignKey]:
    """References of ``spec`` on columns the incoming rows carry, self-references excluded."""
    return [fk for fk in spec.foreign_keys if fk.column in columns and fk.ref_table != spec.name]


def parent_keys(schema: TargetSchema, state, fks: Sequence[ForeignKey]) -> dict[str, DataFrame]:
    return {fk.column: schema.read(fk.ref_table, state).select(fk.ref_column) for fk in fks}


# --------------------------------------------------------------------------
# batch-wise append
# --------------------------------------------------------------------------

def append_feed(schema: TargetSchema, feed: DataFrame, table: str, job: str,
                metadata: Sequence[str], id_order: Sequence[str | Column],
                batch_col: str = "batch_no", batches_per_commit: int = BATCHES_A_COMMIT,
                stop: StopAt | None = None, stats: dict | None = None,
                max_retries: int = 20, whole_feed: DataFrame | None = None) -> DataFrame:
    """Append ``feed`` to ``table`` batch by batch, all or nothing per batch.

    Missing ids start above the largest id in the schema and in the feed, so a
    drawn id never meets one that a later batch brings. Where ``feed`` is one
    delivery of many, ``whole_feed`` has the rows known so far.

    Rules come from the catalog: required columns (less the id, which is
    filled), references, the table's key (its unique group other than the id)
    and the id itself. Every ``batches_per_commit`` batches are committed
    together. Batches already recorded for ``job`` are skipped; if they now come
    with other rows, :class:`LateRowsError` is raised. The stored table is checked
    once for all batches: each commit leaves the verdicts on those behind it to the
    next one, also after a restart, as long as neither the schema nor the feed changes.
    Returns the verdicts of every batch processed under ``job``.

    If another writer commits first, the rest is settled again on the newer state
    (optimistic concurrency); ``stats["retries"]`` counts such restarts.
    """
    spark = schema.spark
    stats = stats if stats is not None else {}
    stats.setdefault("retries", 0)
    spec = schema.catalog[table]
    idc = spec.id_col
    conformed = conform(feed, spec, metadata=[m for m in metadata if m != batch_col], carry=[batch_col])
    key = next(cols for name, cols in spec.unique_keys.items() if idc not in cols)
    rules = batch_append.AppendRules(
        table=table, key=tuple(key), required=tuple(c for c in spec.required if c != idc),
        references=tuple(checked_references(spec, spec.columns)), id_order=tuple(id_order),
        id_col=idc, batch_col=batch_col)

    supplied = supplied_above(feed, whole_feed, idc)
    _refuse_late_rows(schema, conformed, job, batch_col, spec.columns)

    at_once = max(batches_per_commit, BATCHES_A_COMMIT)
    ahead: list[batch_append.BatchVerdict] = []
    kept = version = None
    more = True
    while ahead or more:
        state = schema.state()
        if not ahead or state.version != version:
            done = state.progress.get(job, {}).get("last_batch")
            pending = conformed if done is None else conformed.filter(F.col(batch_col) > F.lit(done))
            ahead, kept = _verdicts_kept(schema, state, pending, job, rules, spec.columns, supplied)
            more = bool(ahead)  # the feed may go on after the batches of an earlier run
            if not ahead:
                ahead = _settle_append(schema, state, pending, rules, spec.columns, supplied, at_once)
                more = len(ahead) == at_once
            if not ahead:
                break
        verdicts, ahead = ahead[:batches_per_commit], ahead[batches_per_commit:]
        arriving = conformed.filter(F.col(batch_col).between(verdicts[0].batch, verdicts[-1].batch))
        rows = batch_append.accepted_rows(spark, arriving, verdicts, rules, spec.columns)
        report = _verdict_rows(spark, [
            (v.batch, v.rows, 0, v.rows if v.accepted else 0, v.accepted, sorted(v.broken), v.digest,
             table, state.version + 1, v.next_id)
            for v in verdicts])

        def write() -> str:
            return schema.store.write_segment(rows, table)

        seg = stop.before_commit(write) if stop else write()
        vseg = schema.store.write_segment(report, _verdict_table(job))
        if ahead and kept is None:
            kept = schema.store.write_segment(_ahead_rows(spark, ahead), AHEAD + job)
        entry = state.tables[table]
        vname = _verdict_table(job)
        old_v = state.tables.get(vname, {"segments": []})["segments"]
        progress = {"last_batch": verdicts[-1].batch, "next_id": verdicts[-1].next_id}
        if ahead:
            progress["ahead"] = {"version": state.version + 1, "segment": kept}
        try:
            version = schema.store.commit(
                state,
                tables={table: {**entry, "segments": entry["segments"] + [seg]},
                        vname: Store.entry(report.schema, old_v + [vseg])},
                next_id=verdicts[-1].next_id,
                progress={job: progress},
            ).version
        except ConcurrentCommitError:
            stats["retries"] += 1
            if stats["retries"] > max_retries:
                raise
            ahead, more = [], True
            continue
        if stop:
            stop.after_commit()
    return recorded_verdicts(schema, job)


def _settle_append(schema: TargetSchema, state, pending: DataFrame, rules: batch_append.AppendRules,
                   columns: Sequence[str], supplied: int, count: int) -> list[batch_append.BatchVerdict]:
    """Verdicts for the lowest ``count`` batches of ``pending`` on the tables of ``state``."""
    upcoming = next_batches(pending, rules.batch_col, count)
    if not upcoming:
        return []
    pending = pending.filter(F.col(rules.batch_col) <= F.lit(upcoming[-1]))
    verdicts, end = batch_append.resolve(pending, schema.read(rules.table, state), parent_keys(schema, state, rules.references),
                                         rules, max(schema.counter(state), supplied))
    digests = {r["batch_no"]: r["digest"] for r in _digests(pending, rules.batch_col, columns).collect()}
    counters = _counters_after(verdicts, end)
    for v in verdicts:
        v.digest, v.next_id = digests[v.batch], counters[v.batch]
    return verdicts


def _ahead_rows(spark, verdicts: Sequence[batch_append.BatchVerdict]) -> DataFrame:
    return spark.createDataFrame([(v.batch, v.rows, v.missing_ids, sorted(v.broken), v.first_id, v.digest, v.next_id)
                                  for v in verdicts], AHEAD_SCHEMA)


def _verdicts_kept(schema: TargetSchema, state, pending: DataFrame, job: str, rules: batch_append.AppendRules,
                   columns: Sequence[str], supplied: int) -> tuple[list[batch_append.BatchVerdict], str | None]:
    """The verdicts that a stopped run of ``job`` left for the batches it did not get to, and
    their segment. None are returned unless they still hold: nothing else was committed since,
    the batches have the same rows, and no id in the feed lies above the counter."""
    progress = state.progress.get(job, {})
    kept = progress.get("ahead")
    if not kept or kept["version"] != state.version or supplied > schema.counter(state):
        return [], None
    found = schema.spark.read.schema(AHEAD_SCHEMA).parquet(kept["segment"]).filter(F.col("batch_no") > F.lit(progress["last_batch"]))
    verdicts = [batch_append.BatchVerdict(r["batch_no"], r["rows"], r["missing_ids"], set(r["rules"]), not r["rules"],
                                          r["first_id"], r["digest"], r["next_id"])
                for r in found.orderBy("batch_no").collect()]
    same = pending.filter(F.col(rules.batch_col) <= F.lit(verdicts[-1].batch))
    delivered = {tuple(r) for r in _digests(same, rules.batch_col, columns).collect()}
    if delivered != {(v.batch, v.rows, v.digest) for v in verdicts}:
        return [], None
    return verdicts, kept["segment"]


# --------------------------------------------------------------------------
# batch-wise upsert
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class UpsertRules:
    table: str
    on: tuple[str, ...]
    keep: tuple[str, ...] = ()
    id_order: tuple[str | Column, ...] = ()
    batch_col: str | None = "batch_no"


def incoming_batches(feed: DataFrame, spec: TableSpec, rules: UpsertRules, metadata: Sequence[str],
                     carry: Sequence[str]) -> DataFrame:
    """``feed`` in the target's types, with ``carry`` and the number of each row's batch."""
    bcol = rules.batch_col
    carried = list(dict.fromkeys([*([bcol] if bcol else []), *carry]))
    rows = present_columns(feed, spec, metadata=[m for m in metadata if m not in carried], carry=carried)
    if not bcol:
        return rows.withColumn(BATCH, F.lit(0).cast("long"))
    return rows.withColumn(BATCH, F.col(bcol).cast("long")).drop(*([] if bcol in carry else [bcol]))


def upsert_target(schema: TargetSchema, state, incoming: DataFrame, rules: UpsertRules, stored: DataFrame,
                  owners: DataFrame | None = None) -> batch_upsert.UpsertTarget:
    """What the rows of ``incoming`` merge into, with the catalog's rules for them."""
    spec = schema.catalog[rules.table]
    keys = normalize_keys(spec, list(rules.on))
    columns = [c for c in spec.columns if c in incoming.columns]
    references = checked_references(spec, columns)
    return batch_upsert.UpsertTarget(
        spec=spec, keys=tuple(keys), kept=frozenset(normalize_keep(spec, rules.keep, columns, keys)), stored=stored,
        parents=parent_keys(schema, state, references), references=tuple(references),
        required=tuple(c for c in spec.required if c != spec.id_col), owners=owners)


def upsert_feed(schema: TargetSchema, feed: DataFrame, rules: UpsertRules, job: str,
                metadata: Sequence[str] = (), carry: Sequence[str] = (),
                stop: StopAt | None = None, stats: dict | None = None,
                max_retries: int = 20, batches_per_commit: int = BATCHES_A_COMMIT,
                whole_feed: DataFrame | None = None, keep_changes: bool = False) -> DataFrame:
    """Upsert ``feed`` into ``rules.table`` batch by batch (one batch when
    ``rules.batch_col`` is None), each batch on the state left by the ones
    before. A rejected batch changes nothing. Inserted rows lacking an id draw
    consecutive ids in ``rules.id_order`` from one above the largest id in the
    schema and the feed (``whole_feed`` where ``feed`` is one delivery of many);
    the counter never falls. Every ``batches_per_commit`` batches publish a new
    table version together with the counter and the job's progress, and are
    recomputed if another writer commits first. Batches already recorded for
    ``job`` are skipped; if they now come with other rows or values,
    :class:`LateRowsError` is raised. With ``keep_changes`` the same commit records
    what every batch changed (see :mod:`tableload.plans.changes`).
    """
    stats = stats if stats is not None else {}
    stats.setdefault("retries", 0)
    spec = schema.catalog[rules.table]
    incoming = incoming_batches(feed, spec, rules, metadata, carry)
    supplied = supplied_above(feed, whole_feed, spec.id_col) if spec.id_col in feed.columns else 1
    if rules.batch_col:
        _refuse_late_rows(schema, incoming, job, BATCH, _written(incoming, spec))
    one_by_one_to = None
    while True:
        state = schema.state()
        done = state.progress.get(job, {}).get("last_batch")
        pending = incoming if done is None else incoming.filter(F.col(BATCH) > F.lit(done))
        alone = not rules.batch_col or one_by_one_to is not None and (done is None or done < one_by_one_to)
        count = 1 if alone else batches_per_commit
        upcoming = next_batches(pending, BATCH, count)
        if upcoming:
            pending = pending.filter(F.col(BATCH) <= F.lit(upcoming[-1]))
            target = upsert_target(schema, state, incoming, rules, schema.read(rules.table, state))
            settled = batch_upsert.settle_upsert(schema.spark, pending, target, max(schema.counter(state), supplied),
                                                 list(rules.id_order), alone or len(upcoming) == 1, keep_changes)
            if settled is None:
                one_by_one_to = upcoming[-1]
                continue
            try:
                _publish_upsert(schema, state, pending, target, settled, job, stop, bool(rules.batch_col))
            except ConcurrentCommitError:
                stats["retries"] += 1
                if stats["retries"] > max_retries:
                    raise
                continue
        if len(upcoming) < count or not rules.batch_col:
            return recorded_verdicts(schema, job)


def _written(incoming: DataFrame, spec: TableSpec) -> list[str]:
    return [c for c in spec.columns if c in incoming.columns]


def verdict_report(spark, pending: DataFrame, spec: TableSpec, settled: batch_upsert.Settled, version: int | None = None) -> DataFrame:
    """A row per batch: its counts, the rules it broke, a digest of what it delivered, and
    the schema's ``version`` and next free id with it."""
    counters = _counters_after(settled.verdicts, settled.next_id)
    digests = {r["batch_no"]: r["digest"] for r in _digests(pending, BATCH, _written(pending, spec)).collect()}
    return _verdict_rows(spark, [(v.batch, v.rows, v.matched, v.inserted, v.accepted, sorted(v.broken), digests[v.batch],
                                  spec.name, version, counters[v.batch]) for v in settled.verdicts])


def _publish_upsert(schema: TargetSchema, state, pending: DataFrame, target: batch_upsert.UpsertTarget,
                    settled: batch_upsert.Settled, job: str, stop: StopAt | None, batched: bool) -> None:
    """Write the table after the settled batches and everything recorded with it, in one commit."""
    spec, store = target.spec, schema.store
    tables: dict[str, dict] = {}

    def add(name: str, rows: DataFrame) -> None:
        old = state.tables.get(name, {"segments": []})["segments"]
        tables[name] = Store.entry(rows.schema, [*old, store.write_segment(rows, name)])

    def write() -> None:
        if any(v.accepted for v in settled.verdicts):
            segment = store.write_segment(batch_upsert.table_after(target.stored, settled, spec, target.keys), spec.name)
            tables[spec.name] = {**state.tables[spec.name], "segments": [segment]}
            if changes.BEFORE in settled.rows.columns:
                add(changes.table_name(job), changes.from_settled(settled.rows, spec))

    if stop:
        stop.before_commit(write)
    else:
        write()
    report = verdict_report(schema.spark, pending, spec, settled, state.version + 1)
    if not batched:
        report = report.withColumn("batch_no", F.lit(None).cast("long"))
    add(_verdict_table(job), report)
    store.commit(state, tables=tables, next_id=settled.next_id,
                 progress={job: {"last_batch": settled.verdicts[-1].batch, "next_id": settled.next_id}})
    if stop:
        stop.after_commit()


# --------------------------------------------------------------------------
# replace
# --------------------------------------------------------------------------

def replace_table(schema: TargetSchema, source: DataFrame, table: str, id_order: Sequence[str | Column],
                  metadata: Sequence[str] = (), counter_tables: Sequence[str] | None = None) -> int:
    """Replace every row of ``table`` with ``source``, checked first.

    Refused, changing nothing, when another table references ``table``, when a
    row has a NULL required column or an unknown reference, or when a unique
    key repeats. Rows lacking an id draw them from one above the largest id in
    the schema and the source. Returns the new counter.
    """
    refs = referencing_columns(schema.catalog, table)
    if refs:
        raise RefusedLoad(f"{table} is referenced by " + ", ".join(f"{t}.{c}" for t, c in refs))
    spec = schema.catalog[table]
    idc = spec.id_col
    state = schema.state()
    rows = conform(source, spec, metadata)
    problems = []
    required = [c for c in spec.required if c != idc]
    if required and checks.any_rows(checks.null_violations(rows, required)):
        problems.append("required")
    for fk in checked_references(spec, spec.columns):
        if checks.any_rows(checks.orphan_rows(rows, schema.read(fk.ref_table, state), fk.column, fk.ref_column)):
            problems.append(f"reference {fk.column}")
    for name, cols in spec.unique_keys.items():
        if checks.any_rows(checks.duplicate_keys(rows, list(cols))):
            problems.append(f"unique {name}")
    if problems:
        raise RefusedLoad(f"replacing {table} refused: " + ", ".join(problems))
    counter = schema.counter(state)
    counter = max(counter, _next_above(rows, idc))
    filled, end = assign_ids(rows, list(id_order), start=counter, id_col=idc)
    seg = schema.store.write_segment(filled.select(*spec.columns), table)
    schema.store.commit(state, tables={table: {**state.tables[table], "segments": [seg]}},
                        next_id=max(end, counter))
    return max(end, counter)


def supplied_above(feed: DataFrame, whole_feed: DataFrame | None, idc: str) -> int:
    """One above the largest id the deliveries bring."""
    known = _next_above(feed, idc)
    return known if whole_feed is None else max(known, _next_above(whole_feed, idc))


def _next_above(df: DataFrame, idc: str) -> int:
    top = df.agg(F.max(idc)).first()[0]
    return 1 if top is None else int(top) + 1


def append_checked(schema: TargetSchema, source: DataFrame, table: str,
                   id_order: Sequence[str | Column] = (), metadata: Sequence[str] = ()) -> int:
    """Append ``source`` to ``table`` as one load, checked against the catalog.

    Refused, changing nothing, on a NULL required column, an unknown reference
    (rows may reference rows of the same load), a key repeated in the load or
    already stored. Returns the new counter.
    """
    spec = schema.catalog[table]
    idc = spec.id_col
    state = schema.state()
    rows = conform(source, spec, metadata)
    stored = schema.read(table, state)
    required = [c for c in spec.required if c != idc]
    problems = []
    if required and checks.any_rows(checks.null_violations(rows, required)):
        problems.append("required")
    for fk in spec.foreign_keys:
        parent = schema.read(fk.ref_table, state)
        if fk.ref_table == table:
            parent = parent.select(fk.ref_column).unionByName(rows.select(fk.ref_column))
        if checks.any_rows(checks.orphan_rows(rows, parent, fk.column, fk.ref_column)):
            problems.append(f"reference {fk.column}")
    for name, cols in spec.unique_keys.items():
        both = stored.select(*cols).unionByName(rows.select(*cols))
        if checks.any_rows(checks.duplicate_keys(both, list(cols))):
            problems.append(f"unique {name}")
    if problems:
        raise RefusedLoad(f"appending to {table} refused: " + ", ".join(problems))
    counter = max(schema.counter(state), _next_above(rows, idc) if idc else 1)
    if idc and id_order:
        rows, end = assign_ids(rows, list(id_order), start=counter, id_col=idc)
    else:
        end = counter
    seg = schema.store.write_segment(rows.select(*spec.columns), table)
    entry = state.tables[table]
    schema.store.commit(state, tables={table: {**entry, "segments": entry["segments"] + [seg]}},
                        next_id=max(end, counter))
    return max(end, counter)
