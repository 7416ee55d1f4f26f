"""Jobs for a spring and well register kept in a geodata target schema.

The schema's catalog (one row per target column) declares the target tables
``t_ili2db_dataset``, ``t_ili2db_basket``, ``spring_kind``, ``spring``,
``capture`` and ``measurement``; the registries are seeded from
``dataset_defs`` and ``basket_defs``; ``spring_feed``, ``capture_feed`` and
``measurement_feed`` are the feeds loaded into them. Every job takes the folder
holding those Parquet tables and returns a DataFrame. Jobs that load keep their
versioned copy of the schema in a new folder under the session's checkpoint
folder, so the input tables are never changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.functions.expressions import differs, is_uuid_v4, strip_fold
from tableload.operators import cascade, checks, ids, registry
from tableload.operators.conform import conform, match_columns
from tableload.plans import loads, reset
from tableload.plans.target import TargetSchema
from tableload.sources.scratch import new_work_dir
from tableload.sources.tables import read_catalog, read_table, table_path
from tableload.spec import Catalog
from tableload.streaming import feeds as streams

# Feed -> (target table, load bookkeeping columns that are never written).
FEEDS = {
    "spring_feed": ("spring", ("batch_no", "extracted_at")),
    "capture_feed": ("capture", ()),
    "measurement_feed": ("measurement", ("batch_no", "received_at")),
}
# Natural keys the feeds are merged on.
FEED_KEYS = {
    "spring_feed": ("code",),
    "capture_feed": ("spring_ref", "capture_no"),
    "measurement_feed": ("spring_ref", "measured_at"),
}
REGISTRIES = (registry.DATASET_TABLE, registry.BASKET_TABLE)
DATA_TABLES = ("spring", "capture", "measurement")
# Tables whose ids share the schema's counter, as stored in the input folder.
ID_TABLES = ("dataset_defs", "basket_defs", "spring", "capture", "measurement")



def spring_id_order() -> tuple[Column, ...]:
    """Inserted springs draw ids by code (NULLs last), then extraction time."""
    return (F.col("code").asc_nulls_last(), F.col("extracted_at").asc_nulls_last())


def measurement_id_order() -> tuple[Column, ...]:
    return (F.col("spring_ref").asc_nulls_first(), F.col("measured_at").asc_nulls_first())


def capture_id_order() -> tuple[Column, ...]:
    return (F.col("spring_ref").asc_nulls_first(), F.col("capture_no").asc_nulls_first())


# --------------------------------------------------------------------------
# inputs
# --------------------------------------------------------------------------

def catalog(spark: SparkSession, base: str) -> Catalog:
    return read_catalog(spark, base)


def target_table(spark: SparkSession, base: str, cat: Catalog, name: str) -> DataFrame:
    """A stored target table read with its catalog types."""
    return read_table(spark, base, name, cat[name].schema)


def seeded_registries(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {registry.DATASET_TABLE: registry.dataset_rows(read_table(spark, base, "dataset_defs")),
            registry.BASKET_TABLE: registry.basket_rows(read_table(spark, base, "basket_defs"))}


def schema_tables(spark: SparkSession, base: str, cat: Catalog) -> dict[str, DataFrame]:
    """Every target table as it stands, registries as seeded from their definitions."""
    out = seeded_registries(spark, base)
    for name in cat.names():
        if name not in out:
            out[name] = target_table(spark, base, cat, name)
    return out


def open_schema(spark: SparkSession, base: str, name: str, cat: Catalog | None = None) -> TargetSchema:
    """A new versioned copy of the target schema for one job run."""
    cat = cat or catalog(spark, base)
    files = {t: table_path(base, t) for t in cat.names() if t not in REGISTRIES}
    return TargetSchema.create(spark, new_work_dir(spark, name), cat, files,
                               read_table(spark, base, "dataset_defs"), read_table(spark, base, "basket_defs"))


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------
# conform and schema checks
# --------------------------------------------------------------------------

def conform_feed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    table, metadata = FEEDS[feed]
    return conform(read_table(spark, base, feed), catalog(spark, base)[table], metadata)


def conform_spring_feed(spark: SparkSession, base: str) -> DataFrame:
    """spring_feed in spring's columns and types; status takes its default."""
    return conform_feed(spark, base, "spring_feed")


def conform_capture_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """capture_feed in capture's columns and types; built_year rounds halves to even."""
    return conform_feed(spark, base, "capture_feed")


def conform_measurement_feed(spark: SparkSession, base: str) -> DataFrame:
    """measurement_feed in measurement's columns and types, load metadata dropped."""
    return conform_feed(spark, base, "measurement_feed")


def feed_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Each feed column against its target: metadata, unknown, absent, same or cast."""
    cat = catalog(spark, base)
    rows = []
    for feed, (table, metadata) in FEEDS.items():
        spec = cat[table]
        schema = read_table(spark, base, feed).schema
        meta = {m.lower() for m in metadata}
        seen = set()
        for f in schema.fields:
            ftype = f.dataType.simpleString()
            if f.name.lower() in meta:
                rows.append((feed, f.name, ftype, None, "metadata", None))
            elif spec.has(f.name):
                target = spec.column_field(f.name)
                seen.add(target.name)
                ttype = target.dataType.simpleString()
                rows.append((feed, target.name, ftype, ttype, "same" if ftype == ttype else "cast", None))
            else:
                rows.append((feed, f.name, ftype, None, "unknown", None))
        for t in spec.schema.fields:
            if t.name not in seen:
                rows.append((feed, t.name, None, t.dataType.simpleString(), "absent", spec.defaults.get(t.name)))
    return spark.createDataFrame(rows, "feed_table string, column_name string, feed_type string, "
                                       "target_type string, status string, default_value string")


# --------------------------------------------------------------------------
# checks on feeds and stored tables
# --------------------------------------------------------------------------

def duplicate_keys_spring_feed(spark: SparkSession, base: str) -> DataFrame:
    """Codes repeated within one spring_feed batch (compared exactly)."""
    return checks.duplicate_keys(read_table(spark, base, "spring_feed"), ["batch_no", "code"])


def duplicate_keys_measurement_feed(spark: SparkSession, base: str) -> DataFrame:
    """(spring_ref, measured_at) repeated within one measurement_feed batch."""
    return checks.duplicate_keys(read_table(spark, base, "measurement_feed"),
                                 ["batch_no", "spring_ref", "measured_at"])


def orphan_springs_measurement_feed(spark: SparkSession, base: str) -> DataFrame:
    """measurement_feed rows whose spring_ref names no stored spring."""
    return checks.orphan_rows(read_table(spark, base, "measurement_feed"),
                              read_table(spark, base, "spring"), "spring_ref", "t_id")


def null_violations_measurement_feed(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows with NULL in a column measurement requires and the loader does not fill."""
    spec = catalog(spark, base)["measurement"]
    feed = read_table(spark, base, "measurement_feed")
    found = match_columns(feed, spec, FEEDS["measurement_feed"][1])
    required = [found[c] for c in spec.required if c != spec.id_col and c in found]
    return checks.null_violations(feed, required, with_names="null_columns")


def orphan_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Per table and feed, each unknown non-NULL t_basket with its row count."""
    baskets = read_table(spark, base, "basket_defs").select("t_id")
    parts = []
    for name in ("spring", "capture", "measurement", "spring_feed", "capture_feed", "measurement_feed"):
        counts = (read_table(spark, base, name).filter(F.col("t_basket").isNotNull())
                  .groupBy("t_basket").agg(F.count(F.lit(1)).alias("rows")))
        parts.append(checks.orphan_rows(counts, baskets, "t_basket", "t_id")
                     .select(F.lit(name).alias("table_name"), "t_basket", "rows"))
    return _union(parts)


def unknown_kind_codes(spark: SparkSession, base: str) -> DataFrame:
    """Spring kinds that are no code-list value, with the code they match once
    trimmed and lower-cased."""
    kinds = (read_table(spark, base, "spring").filter(F.col("kind").isNotNull())
             .groupBy("kind").agg(F.count(F.lit(1)).alias("rows")))
    codes = read_table(spark, base, "spring_kind").select("ilicode")
    unknown = checks.orphan_rows(kinds, codes, "kind", "ilicode")
    folded = codes.groupBy(strip_fold(F.col("ilicode")).alias("_fold")).agg(F.min("ilicode").alias("close_match"))
    return (unknown.join(folded, strip_fold(F.col("kind")) == F.col("_fold"), "left")
            .select("kind", "rows", "close_match"))


def t_ili_tid_audit(spark: SparkSession, base: str) -> DataFrame:
    """Springs whose transfer id is missing, malformed or shared."""
    spring = read_table(spark, base, "spring").select("t_id", "t_ili_tid")
    shared = checks.duplicate_keys(spring, ["t_ili_tid"]).select("t_ili_tid", F.lit(True).alias("_shared"))
    problem = (F.when(F.col("t_ili_tid").isNull(), "missing")
               .when(~is_uuid_v4(F.col("t_ili_tid")), "malformed")
               .when(F.col("_shared"), "shared"))
    return (spring.join(shared, "t_ili_tid", "left").withColumn("problem", problem)
            .filter(F.col("problem").isNotNull()).select("t_id", "t_ili_tid", "problem"))


def t_id_collisions_across_tables(spark: SparkSession, base: str) -> DataFrame:
    """Ids used in more than one target table (registries as their definitions)."""
    named = {"dataset_defs": "dataset_defs", "basket_defs": "basket_defs",
             "spring": "spring", "capture": "capture", "measurement": "measurement"}
    ids_ = _union(read_table(spark, base, t).filter(F.col("t_id").isNotNull())
                  .select("t_id", F.lit(n).alias("table_name")) for t, n in named.items())
    return (ids_.groupBy("t_id").agg(F.array_sort(F.collect_set("table_name")).alias("tables"))
            .filter(F.size("tables") >= 2))


def _basket_counts(spark: SparkSession, base: str) -> DataFrame:
    return _union(read_table(spark, base, t).groupBy("t_basket").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(t).alias("table_name"), "t_basket", "rows") for t in DATA_TABLES)


def basket_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per basket in each data table, with the basket's topic."""
    topics = read_table(spark, base, "basket_defs").select(F.col("t_id").alias("_b"), "topic")
    counts = _basket_counts(spark, base)
    return (counts.join(topics, counts.t_basket == topics._b, "left")
            .select("table_name", "t_basket", "topic", "rows"))


def dataset_load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Springs, captures and readings per dataset, through their baskets."""
    datasets = read_table(spark, base, "dataset_defs").select(F.col("t_id").alias("dataset_t_id"), "datasetname")
    baskets = read_table(spark, base, "basket_defs").select(F.col("t_id").alias("_b"), F.col("dataset_t_id").alias("_d"))
    counts = _basket_counts(spark, base)
    known = datasets.select(F.col("dataset_t_id").alias("_known"))
    per = (counts.join(baskets, counts.t_basket == baskets._b, "left")
           .join(known, F.col("_d") == F.col("_known"), "left")
           .groupBy(F.col("_known").alias("dataset_t_id"))
           .agg(*[F.sum(F.when(F.col("table_name") == t, F.col("rows")).otherwise(0)).alias(alias)
                  for t, alias in (("spring", "springs"), ("capture", "captures"), ("measurement", "readings"))]))
    every = datasets.unionByName(
        datasets.sparkSession.createDataFrame([(None, None)], "dataset_t_id bigint, datasetname string"))
    return (every.join(per, every.dataset_t_id.eqNullSafe(per.dataset_t_id), "left")
            .select(every.dataset_t_id, "datasetname",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("springs", "captures", "readings")]))


def validate_target_schema(spark: SparkSession, base: str) -> DataFrame:
    """Violations per catalog rule: required columns, unique groups, references."""
    cat = catalog(spark, base)
    tables = schema_tables(spark, base, cat)
    parts = []
    for name in cat.names():
        spec, df = cat[name], tables[name]
        if name == registry.BASKET_TABLE:
            df = df.drop("t_ili_tid").withColumn("t_ili_tid", F.lit("-"))
        if spec.required:
            parts.append(df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in spec.required])
                         .select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.coalesce(F.col(c), F.lit(0)).alias("v"))
                                                     for c in spec.required])).alias("x"))
                         .select(F.lit(name).alias("table_name"), F.lit("required").alias("rule"),
                                 F.col("x.c").alias("constraint_name"), F.col("x.v").cast("bigint").alias("violations")))
        for group, cols in spec.unique_keys.items():
            dup = checks.duplicate_keys(df, list(cols))
            parts.append(dup.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
                         .select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                                 F.lit(group).alias("constraint_name"), "violations"))
        for fk in spec.foreign_keys:
            per_value = df.filter(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(F.count(F.lit(1)).alias("_n"))
            orphans = checks.orphan_rows(per_value, tables[fk.ref_table], fk.column, fk.ref_column)
            parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
                         .select(F.lit(name).alias("table_name"), F.lit("reference").alias("rule"),
                                 F.lit(fk.column).alias("constraint_name"), "violations"))
    return _union(parts)


def foreign_key_closure(spark: SparkSession, base: str, roots: Sequence[str] = REGISTRIES) -> DataFrame:
    """Tables depending on each root through the catalog's references."""
    return cascade.foreign_key_closure(spark, catalog(spark, base), roots)


def load_order(spark: SparkSession, base: str) -> DataFrame:
    """Load level per table: referenced tables first, cycles NULL."""
    return cascade.load_order(spark, catalog(spark, base))


def replace_spring_refused(spark: SparkSession, base: str) -> DataFrame:
    """Try to replace spring with spring_feed; the replace is refused because
    other tables reference spring. Returns those references."""
    cat_df = read_table(spark, base, "target_columns")
    refs = (cat_df.filter((F.col("ref_table") == "spring") & (F.col("table_name") != "spring"))
            .select("table_name", "column_name").distinct())
    schema = open_schema(spark, base, "replace_spring")
    try:
        loads.replace_table(schema, read_table(spark, base, "spring_feed"), "spring", spring_id_order(),
                            metadata=FEEDS["spring_feed"][1])
    except reset.RefusedLoad:
        return refs
    raise RuntimeError("replacing a referenced table was not refused")


def spring_feed_code_variants(spark: SparkSession, base: str) -> DataFrame:
    """Feed codes that equal no stored code exactly but one after trimming and
    lower-casing: the exact-match upsert would insert them as new springs."""
    feed = read_table(spark, base, "spring_feed").filter(F.col("code").isNotNull()) \
        .groupBy("batch_no", "code").agg(F.count(F.lit(1)).alias("rows"))
    stored = read_table(spark, base, "spring").filter(F.col("code").isNotNull()).select(
        F.col("code").alias("stored_code"), strip_fold(F.col("code")).alias("_fold"))
    exact = stored.select(F.col("stored_code").alias("code"))
    unmatched = feed.join(exact, "code", "left_anti")
    return (unmatched.join(stored, strip_fold(unmatched["code"]) == stored["_fold"])
            .select("batch_no", "code", "stored_code", "rows"))


def late_measurements_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per feed batch, readings whose time is not after the latest stored reading
    of their spring (late rows, merged like any other), and all its rows."""
    latest = (read_table(spark, base, "measurement").groupBy("spring_ref")
              .agg(F.max("measured_at").alias("_latest")))
    feed = read_table(spark, base, "measurement_feed")
    late = F.col("_latest").isNotNull() & F.col("measured_at").isNotNull() & (F.col("measured_at") <= F.col("_latest"))
    return (feed.join(latest, "spring_ref", "left").groupBy("batch_no")
            .agg(F.sum(late.cast("long")).alias("late_rows"), F.count(F.lit(1)).alias("rows")))


# --------------------------------------------------------------------------
# ids and registries
# --------------------------------------------------------------------------

def sync_id_counter(spark: SparkSession, base: str, current: int = 1) -> DataFrame:
    """Largest id across the schema and the next free one, never moving back."""
    return ids.id_high_water([read_table(spark, base, t) for t in ID_TABLES], current)


def id_high_water_rewind(spark: SparkSession, base: str, current: int = 1) -> DataFrame:
    """The sync after an insert, from the loaded source alone, allowed to move back."""
    return ids.id_high_water([read_table(spark, base, "capture_feed")], current, allow_rewind=True)


def seed_dataset_registry(spark: SparkSession, base: str) -> DataFrame:
    """Dataset registry rows from dataset_defs."""
    return registry.dataset_rows(read_table(spark, base, "dataset_defs"))


def seed_basket_registry(spark: SparkSession, base: str) -> DataFrame:
    """Basket registry rows from basket_defs, each with a fresh UUID."""
    return registry.basket_rows(read_table(spark, base, "basket_defs"))


# After (batch_no, spring_ref, measured_at) the remaining columns break ties, so
# the ids never depend on how rows are partitioned.
FEED_TIEBREAK = ("received_at", "t_basket", "flow_lpm", "temperature_c", "conductivity_us",
                 "method", "quality", "remarks")


def assign_ids_measurement_feed(spark: SparkSession, base: str, start: int | None = None) -> DataFrame:
    """Consecutive ids for feed rows lacking one, in (batch_no, spring_ref, measured_at) order."""
    feed = read_table(spark, base, "measurement_feed")
    if start is None:
        frames = [read_table(spark, base, t) for t in ID_TABLES] + [feed]
        start = ids.next_id_value(frames, current=1)
    order = [F.col("batch_no"), *measurement_id_order(), *[F.col(c).asc_nulls_first() for c in FEED_TIEBREAK]]
    out, _ = ids.assign_ids(feed, order, start=start)
    return out


# --------------------------------------------------------------------------
# approximate profiles
# --------------------------------------------------------------------------

# Distinct counts use HLL sketches with 2**14 buckets (about 0.8% standard
# error, so the 5% bound holds far more often than 95% of the time). The sketch
# travels as one compact binary value per partition, however many columns.
SKETCH_LG_K = 14


def approx_distinct(c: Column) -> Column:
    """Estimated number of distinct non-NULL values; every type is hashed whole
    (lists and bytes included) to a 64-bit value first."""
    hashed = F.when(c.isNotNull(), F.xxhash64(c))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_LG_K)).cast("double")


def approx_feed_key_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Exact rows and approximate distinct natural keys per feed."""
    parts = []
    for feed, key in FEED_KEYS.items():
        df = read_table(spark, base, feed)
        complete = F.lit(True)
        for k in key:
            complete = complete & F.col(k).isNotNull()
        value = F.struct(*[F.col(k) for k in key])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            approx_distinct(F.when(complete, value)).alias("keys"))
                     .select(F.lit(feed).alias("feed_table"), "rows", "keys"))
    return _union(parts)


def approx_feed_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Exact NULL counts and approximate distinct counts per feed column, one pass per feed."""
    parts = []
    for feed in FEEDS:
        df = read_table(spark, base, feed)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.sum(c.isNull().cast("long")).alias(f"_n{i}"))
            aggs.append(approx_distinct(c).alias(f"_d{i}"))
        stacked = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                     F.col(f"_d{i}").cast("double").alias("distinct"))
            for i, f in enumerate(df.schema.fields)]))
        parts.append(df.agg(*aggs).select(F.col("_rows").alias("rows"), stacked.alias("x"))
                     .select(F.lit(feed).alias("feed_table"), "x.column_name", "rows",
                             F.coalesce(F.col("x.nulls"), F.lit(0)).alias("nulls"), "x.distinct"))
    return _union(parts)


# --------------------------------------------------------------------------
# snapshot comparison and pass-through
# --------------------------------------------------------------------------

def capture_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Inserted, deleted, changed or same per (spring_ref, capture_no)."""
    cat = catalog(spark, base)
    spec = cat["capture"]
    stored = target_table(spark, base, cat, "capture")
    snap = conform(read_table(spark, base, "capture_feed"), spec)
    key = ["spring_ref", "capture_no"]
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in spec.columns], F.lit(True).alias("_s"))
    n = snap.select(*[F.col(c).alias(f"n_{c}") for c in spec.columns], F.lit(True).alias("_n"))
    joined = s.join(n, [s[f"s_{k}"] == n[f"n_{k}"] for k in key], "full_outer")
    compared = [c for c in spec.columns if c not in key]
    diffs = []
    for c in compared:
        if c == spec.id_col:
            d = F.col(f"n_{c}").isNotNull() & differs(F.col(f"s_{c}"), F.col(f"n_{c}"))
        else:
            d = differs(F.col(f"s_{c}"), F.col(f"n_{c}"))
        diffs.append(F.when(d, F.lit(c)))
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    both = F.col("_s").isNotNull() & F.col("_n").isNotNull()
    change = (F.when(F.col("_s").isNull(), "inserted").when(F.col("_n").isNull(), "deleted")
              .when(F.size(changed) > 0, "changed").otherwise("same"))
    return joined.select(
        *[F.coalesce(F.col(f"s_{k}"), F.col(f"n_{k}")).alias(k) for k in key],
        change.alias("change"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def _column_differences(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str],
                        ) -> DataFrame:
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in columns])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in columns])
    joined = b.join(a, b[f"b_{key}"] == a[f"a_{key}"], "full_outer")
    diffs = F.filter(F.array(*[F.when(differs(F.col(f"b_{c}"), F.col(f"a_{c}")), F.lit(c)) for c in columns]),
                     lambda x: x.isNotNull())
    return joined.select(F.coalesce(F.col(f"b_{key}"), F.col(f"a_{key}")).alias(key),
                         F.explode(diffs).alias("column_name"))


def payload_passthrough_spring(spark: SparkSession, base: str) -> DataFrame:
    """Load spring into an empty copy of itself and list every value that changed."""
    cat = catalog(spark, base)
    spec = cat["spring"]
    copy = Catalog({"spring": spec, registry.BASKET_TABLE: cat[registry.BASKET_TABLE],
                    registry.DATASET_TABLE: cat[registry.DATASET_TABLE]})
    schema = TargetSchema.create(spark, new_work_dir(spark, "passthrough"), copy, {},
                                 read_table(spark, base, "dataset_defs"), read_table(spark, base, "basket_defs"))
    original = target_table(spark, base, cat, "spring")
    loads.append_checked(schema, original, "spring")
    return _column_differences(original, schema.read("spring"), "t_id", spec.columns)


# --------------------------------------------------------------------------
# batch-wise loads
# --------------------------------------------------------------------------

def appended_measurements(spark: SparkSession, base: str, job: str, schema: TargetSchema | None = None,
                          **kw) -> tuple[TargetSchema, DataFrame]:
    """(target schema, verdicts) after appending measurement_feed batch by batch."""
    schema = schema or open_schema(spark, base, job)
    verdicts = loads.append_feed(schema, read_table(spark, base, "measurement_feed"), "measurement", job,
                                 FEEDS["measurement_feed"][1], measurement_id_order(), **kw)
    return schema, verdicts


def append_measurement_feed(spark: SparkSession, base: str) -> DataFrame:
    """measurement after appending measurement_feed batch by batch."""
    schema, _ = appended_measurements(spark, base, "append_measurement_feed")
    return schema.read("measurement")


def _any_rule(names: Sequence[str]) -> Column:
    return F.exists("rules", lambda r: r.isin(*names))


def _flags(verdicts: DataFrame, mapping: dict[str, Sequence[str]]) -> list[Column]:
    return [_any_rule(list(names)).alias(flag) for flag, names in mapping.items()]


def measurement_feed_batch_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per batch: accepted or not, and which load rules it breaks."""
    _, verdicts = appended_measurements(spark, base, "measurement_verdicts")
    return verdicts.select(
        "batch_no", "rows", "accepted",
        *_flags(verdicts, {"null_required": ["null_required"], "unknown_basket": ["unknown:t_basket"],
                           "unknown_spring": ["unknown:spring_ref"], "key_stored": ["key_stored"],
                           "key_repeated": ["key_repeated"], "id_taken": ["id_taken"]}))


def resume_measurement_load_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """The batch-wise append stopped part way several times and restarted each time."""
    feed = read_table(spark, base, "measurement_feed")
    schema = open_schema(spark, base, "resume_measurements")
    batches = feed.select("batch_no").distinct().count()
    per_commit = max(1, -(-batches // 4))
    stops = [loads.StopAt(1, during_write=True), loads.StopAt(1), loads.StopAt(2, during_write=True)]
    for stop in stops + [None]:
        try:
            loads.append_feed(schema, feed, "measurement", "append", FEEDS["measurement_feed"][1],
                              measurement_id_order(), batches_per_commit=per_commit, stop=stop)
            break
        except loads.JobStopped:
            continue
    return schema.read("measurement")


def merged_springs(spark: SparkSession, base: str, job: str, keep: Sequence[str] = (),
                   schema: TargetSchema | None = None, feed: DataFrame | None = None,
                   batch_col: str | None = "batch_no", **kw) -> tuple[TargetSchema, DataFrame]:
    """(target schema, verdicts) after merging spring_feed batch by batch."""
    schema = schema or open_schema(spark, base, job)
    feed = feed if feed is not None else read_table(spark, base, "spring_feed")
    rules = loads.UpsertRules("spring", on=FEED_KEYS["spring_feed"], keep=tuple(keep),
                              id_order=spring_id_order(), batch_col=batch_col)
    verdicts = loads.upsert_feed(schema, feed, rules, job, metadata=FEEDS["spring_feed"][1],
                                 carry=("extracted_at",), **kw)
    return schema, verdicts


def upsert_spring_feed(spark: SparkSession, base: str) -> DataFrame:
    """spring after merging spring_feed on code, batch by batch, NULLs never erasing."""
    schema, _ = merged_springs(spark, base, "upsert_spring_feed")
    return schema.read("spring")


def upsert_spring_feed_keep(spark: SparkSession, base: str) -> DataFrame:
    """As upsert_spring_feed, with t_id and valid_from written on insert only."""
    schema, _ = merged_springs(spark, base, "upsert_spring_feed_keep", keep=("t_id", "valid_from"))
    return schema.read("spring")


def spring_feed_batch_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per spring_feed batch: accepted or not, rows matched and inserted, rules broken."""
    _, verdicts = merged_springs(spark, base, "spring_verdicts")
    flags = _flags(verdicts, {"repeated_code": ["key_repeated"],
                              "bad_basket": ["null_required", "unknown:t_basket"],
                              "id_taken": ["id_taken"]})
    return verdicts.select("batch_no", "rows", "matched", "inserted", *flags, "accepted")


def null_never_erases_audit(spark: SparkSession, base: str) -> DataFrame:
    """(code, column) pairs where the keep-upsert erased a value or changed a kept
    column, plus any change a second run of the accepted batches makes."""
    cat = catalog(spark, base)
    spec = cat["spring"]
    before = target_table(spark, base, cat, "spring")
    schema, verdicts = merged_springs(spark, base, "audit", keep=("t_id", "valid_from"))
    after = schema.read("spring")
    kept = ("t_id", "valid_from")
    b = before.filter(F.col("code").isNotNull()).select(*[F.col(c).alias(f"b_{c}") for c in spec.columns])
    a = after.filter(F.col("code").isNotNull()).select(*[F.col(c).alias(f"a_{c}") for c in spec.columns])
    pairs = b.join(a, F.col("b_code") == F.col("a_code"))
    broken = F.filter(F.array(*[
        F.when((F.col(f"b_{c}").isNotNull() & F.col(f"a_{c}").isNull())
               | (F.lit(c in kept) & differs(F.col(f"b_{c}"), F.col(f"a_{c}"))), F.lit(c))
        for c in spec.columns]), lambda x: x.isNotNull())
    law = pairs.select(F.col("b_code").alias("code"), F.explode(broken).alias("column_name"))
    feed = read_table(spark, base, "spring_feed").join(verdicts.filter("accepted").select("batch_no"), "batch_no", "left_semi")
    again = feed.withColumn("batch_no", F.col("batch_no") + F.lit(10**12))
    merged_springs(spark, base, "audit_again", keep=kept, schema=schema, feed=again)
    twice = schema.read("spring").filter(F.col("code").isNotNull())
    repeat = _column_differences(after.filter(F.col("code").isNotNull()).withColumnRenamed("code", "_code")
                                 .withColumn("code", F.col("_code")).drop("_code"),
                                 twice, "code", [c for c in spec.columns])
    return law.unionByName(repeat.select("code", "column_name")).distinct()


def resume_spring_upsert_after_stop(spark: SparkSession, base: str) -> DataFrame:
    """The batch-wise spring upsert stopped part way several times and restarted."""
    schema = open_schema(spark, base, "resume_springs")
    batches = read_table(spark, base, "spring_feed").select("batch_no").distinct().count()
    per_commit = max(1, -(-batches // 4))
    stops = [loads.StopAt(0, during_write=True), loads.StopAt(1), loads.StopAt(0, during_write=True)]
    for stop in stops + [None]:
        try:
            merged_springs(spark, base, "upsert", schema=schema, stop=stop, batches_per_commit=per_commit)
            break
        except loads.JobStopped:
            continue
    return schema.read("spring")


def upsert_spring_feed_single_statement(spark: SparkSession, base: str) -> DataFrame:
    """The whole feed as one upsert: refused when any code repeats; returns the repeats."""
    feed = read_table(spark, base, "spring_feed")
    repeats = checks.duplicate_keys(feed, ["code"])
    if not checks.any_rows(repeats):
        merged_springs(spark, base, "single_statement", batch_col=None)
    return repeats


def measurement_rules() -> loads.UpsertRules:
    return loads.UpsertRules("measurement", on=FEED_KEYS["measurement_feed"], id_order=measurement_id_order())


def merged_measurements(spark: SparkSession, base: str, job: str, schema: TargetSchema | None = None,
                        feed: DataFrame | None = None, **kw) -> TargetSchema:
    """The target schema after merging measurement_feed, or a delivery of it, batch by batch."""
    schema = schema or open_schema(spark, base, job)
    feed = feed if feed is not None else read_table(spark, base, "measurement_feed")
    loads.upsert_feed(schema, feed, measurement_rules(), job, metadata=FEEDS["measurement_feed"][1], **kw)
    return schema


def upsert_measurement_corrections(spark: SparkSession, base: str) -> DataFrame:
    """measurement after merging measurement_feed on (spring_ref, measured_at), batch by batch."""
    return merged_measurements(spark, base, "upsert_measurements").read("measurement")


def merged_captures(spark: SparkSession, base: str, job: str) -> TargetSchema:
    """The target schema after merging the capture_feed snapshot in one load."""
    schema = open_schema(spark, base, job)
    rules = loads.UpsertRules("capture", on=FEED_KEYS["capture_feed"], id_order=capture_id_order(), batch_col=None)
    loads.upsert_feed(schema, read_table(spark, base, "capture_feed"), rules, job)
    return schema


def upsert_capture_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """capture after merging the capture_feed snapshot on (spring_ref, capture_no) in one load."""
    return merged_captures(spark, base, "upsert_capture").read("capture")


def replace_capture_from_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """capture replaced by the checked capture_feed snapshot; unchanged if refused."""
    schema = open_schema(spark, base, "replace_capture")
    try:
        loads.replace_table(schema, read_table(spark, base, "capture_feed"), "capture", capture_id_order())
    except reset.RefusedLoad:
        pass
    return schema.read("capture")


# --------------------------------------------------------------------------
# reset, clear and reload
# --------------------------------------------------------------------------

def _reset_report(schema: TargetSchema) -> DataFrame:
    st = schema.state()
    counts = reset.row_counts(schema.spark, {t: schema.read(t, st) for t in schema.catalog.names()})
    return counts.withColumn("next_id", F.lit(st.next_id).cast("bigint"))


def _reset_or_refuse(schema: TargetSchema, spark: SparkSession, base: str) -> bool:
    """Run the reset; a refused reset changes nothing and returns False."""
    try:
        reset.reset_schema(schema, read_table(spark, base, "dataset_defs"), read_table(spark, base, "basket_defs"))
        return True
    except reset.RefusedLoad:
        return False


def reset_target_schema(spark: SparkSession, base: str) -> DataFrame:
    """Clear both registries and their dependents, then seed the registries.
    Refused definitions leave the schema as it was, and the report shows it."""
    schema = open_schema(spark, base, "reset")
    _reset_or_refuse(schema, spark, base)
    return _reset_report(schema)


def start_hook_gated_reset(spark: SparkSession, base: str, enabled: bool = False) -> DataFrame:
    """Reset before a load, only when the transfer switch is on."""
    dataset_defs = read_table(spark, base, "dataset_defs")
    basket_defs = read_table(spark, base, "basket_defs")
    if not enabled:
        return spark.createDataFrame([], "table_name string, rows bigint, next_id bigint")
    schema = open_schema(spark, base, "start_hook")
    _reset_or_refuse(schema, spark, base)
    return _reset_report(schema)


def clear_cascade_from_registries(spark: SparkSession, base: str, enabled: bool = True) -> DataFrame:
    """Empty both registries and every table depending on them; others untouched."""
    cat = catalog(spark, base)
    tables = schema_tables(spark, base, cat)
    cleared, names = cascade.clear_cascade(tables, cat, REGISTRIES, enabled)
    counts = reset.row_counts(spark, cleared)
    flags = spark.createDataFrame([(t, t in names, len(cleared[t].columns)) for t in cleared],
                                  "table_name string, cleared boolean, columns int")
    return counts.join(flags, "table_name").select("table_name", "cleared", "rows", "columns")


def reload_schema_from_models(spark: SparkSession, base: str) -> DataFrame:
    """Reset, then append the current spring, capture and measurement, parents first."""
    cat = catalog(spark, base)
    models = {t: target_table(spark, base, cat, t) for t in DATA_TABLES}
    schema = open_schema(spark, base, "reload", cat)
    if not _reset_or_refuse(schema, spark, base):
        return _reset_report(schema)
    level = cascade.levels(cat)
    for name in sorted(models, key=lambda t: (level.get(t) is None, level.get(t) or 0, t)):
        try:
            loads.append_checked(schema, models[name], name)
        except reset.RefusedLoad:
            break
    return _reset_report(schema)


def clear_dataset_rows(spark: SparkSession, base: str, label: str = "ds_003") -> DataFrame:
    """Rows removed with one dataset: its baskets' rows, then every row referring
    to a removed row, followed until nothing changes."""
    cat = catalog(spark, base)
    datasets = read_table(spark, base, "dataset_defs").filter(F.col("label") == label).select("t_id")
    baskets = (read_table(spark, base, "basket_defs")
               .join(datasets.withColumnRenamed("t_id", "dataset_t_id"), "dataset_t_id", "left_semi")
               .select("t_id"))
    tables = {t: target_table(spark, base, cat, t) for t in DATA_TABLES}
    return cascade.remove_with_references(spark, cat, tables, baskets, "t_basket")


# --------------------------------------------------------------------------
# streaming loads
# --------------------------------------------------------------------------

def _feed_schema(spark: SparkSession, base: str, feed: str) -> T.StructType:
    return read_table(spark, base, feed).schema


def stream_append_measurements(spark: SparkSession, base: str) -> DataFrame:
    """measurement after appending measurement_feed read as a stream of batches."""
    schema = open_schema(spark, base, "stream_append")
    stream = streams.read_feed_stream(spark, base, "measurement_feed", _feed_schema(spark, base, "measurement_feed"))
    known = read_table(spark, base, "measurement_feed")  # what is there at the start

    def apply(df: DataFrame, epoch: int) -> None:
        loads.append_feed(schema, df, "measurement", "stream_append", FEEDS["measurement_feed"][1],
                          measurement_id_order(), whole_feed=known)

    checkpoint = schema.store.root + "/_stream"
    streams.run_until_drained(stream, apply, checkpoint)
    streams.run_until_drained(
        streams.read_feed_stream(spark, base, "measurement_feed", _feed_schema(spark, base, "measurement_feed")),
        apply, checkpoint)
    return schema.read("measurement")


def stream_upsert_spring_feed(spark: SparkSession, base: str) -> DataFrame:
    """spring after applying spring_feed read as a stream of batches."""
    schema = open_schema(spark, base, "stream_springs")
    stream = streams.read_feed_stream(spark, base, "spring_feed", _feed_schema(spark, base, "spring_feed"))
    known = read_table(spark, base, "spring_feed")  # what is there at the start

    def apply(df: DataFrame, epoch: int) -> None:
        merged_springs(spark, base, "stream_springs", schema=schema, feed=df, whole_feed=known)

    streams.run_until_drained(stream, apply, schema.store.root + "/_stream")
    return schema.read("spring")


def stream_upsert_measurement_corrections(spark: SparkSession, base: str) -> DataFrame:
    """measurement after applying measurement_feed as a stream of corrections and new readings."""
    schema = open_schema(spark, base, "stream_corrections")
    stream = streams.read_feed_stream(spark, base, "measurement_feed", _feed_schema(spark, base, "measurement_feed"))
    known = read_table(spark, base, "measurement_feed")  # what is there at the start

    def apply(df: DataFrame, epoch: int) -> None:
        merged_measurements(spark, base, "stream_corrections", schema=schema, feed=df, whole_feed=known)

    streams.run_until_drained(stream, apply, schema.store.root + "/_stream")
    return schema.read("measurement")


def stream_id_high_water(spark: SparkSession, base: str) -> DataFrame:
    """The schema's next free id kept current while measurement_feed streams in."""
    start_row = ids.id_high_water([read_table(spark, base, t) for t in ID_TABLES], current=1).first()
    start, stored_max = int(start_row["next_id"]), start_row["max_id"]
    progress = {"max": None}

    def sink(feed_max: int | None) -> None:
        if feed_max is not None and (progress["max"] is None or feed_max > progress["max"]):
            progress["max"] = int(feed_max)

    root = new_work_dir(spark, "stream_counter")
    stream = streams.read_feed_stream(spark, base, "measurement_feed", _feed_schema(spark, base, "measurement_feed"))
    streams.running_max(stream.select("t_id"), "t_id", sink, root + "/_stream")
    candidates = [v for v in (stored_max, progress["max"]) if v is not None]
    max_id = max(candidates) if candidates else None
    next_id = start if max_id is None else max(start, max_id + 1)
    return spark.createDataFrame([(max_id, next_id)], "max_id bigint, next_id bigint")


# --------------------------------------------------------------------------
# concurrent loads
# --------------------------------------------------------------------------

def concurrent_feed_loads(spark: SparkSession, base: str) -> DataFrame:
    """Two loads into measurement at the same time, then a load racing a reset.

    Writers never lock; each commit names the version it was computed from and
    loses if another writer got there first, in which case its step is
    recomputed on the newer state. One row per load with its outcome.
    """
    import threading

    out = []

    def run(name: str, fn, scenario: str) -> None:
        stats: dict = {}
        try:
            fn(stats)
            out.append((scenario, name, "committed", int(stats.get("retries", 0))))
        except Exception as exc:
            out.append((scenario, name, f"failed: {type(exc).__name__}", int(stats.get("retries", 0))))

    schema = open_schema(spark, base, "concurrent")
    spring_rules = loads.UpsertRules("spring", on=FEED_KEYS["spring_feed"], id_order=spring_id_order())
    readings = read_table(spark, base, "measurement_feed")

    def append_half(name: str, remainder: int, stats: dict) -> None:
        loads.append_feed(schema, readings.filter(F.pmod("batch_no", F.lit(2)) == remainder), "measurement", name,
                          FEEDS["measurement_feed"][1], measurement_id_order(), stats=stats, whole_feed=readings)

    jobs = {
        "append even batches": lambda st: append_half("even", 0, st),
        "append odd batches": lambda st: append_half("odd", 1, st),
    }
    threads = [threading.Thread(target=run, args=(n, f, "two loads")) for n, f in jobs.items()]
    for t in threads:
        t.start()
    for t in threads:
        t.join()

    second = open_schema(spark, base, "concurrent_reset")
    racing = {
        "upsert spring_feed": lambda st: loads.upsert_feed(
            second, read_table(spark, base, "spring_feed"), spring_rules, "springs",
            metadata=FEEDS["spring_feed"][1], carry=("extracted_at",), stats=st),
        "reset": lambda st: reset.reset_schema_retrying(
            second, read_table(spark, base, "dataset_defs"), read_table(spark, base, "basket_defs"), stats=st),
    }
    threads = [threading.Thread(target=run, args=(n, f, "load and reset")) for n, f in racing.items()]
    for t in threads:
        t.start()
    for t in threads:
        t.join()

    outcome = spark.createDataFrame(out, "scenario string, load string, outcome string, retries int")
    finals = []
    for scenario, sch in (("two loads", schema), ("load and reset", second)):
        st = sch.state()
        for table in ("spring", "measurement"):
            finals.append((scenario, table, st.version, st.next_id))
    state = spark.createDataFrame(finals, "scenario string, table_name string, version int, next_id bigint")
    counts = _union(
        reset.row_counts(spark, {t: sch.read(t) for t in ("spring", "measurement")})
        .withColumn("scenario", F.lit(sc)) for sc, sch in (("two loads", schema), ("load and reset", second)))
    return (outcome.join(state.join(counts, ["scenario", "table_name"]), "scenario")
            .select("scenario", "load", "outcome", "retries", "table_name", "rows", "version", "next_id"))
