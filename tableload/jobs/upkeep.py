"""Jobs that look after the register as a whole: its ids, its references and its limits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.jobs import register
from tableload.operators import checks, registry
from tableload.operators.chains import chain_ends
from tableload.operators.conform import conform
from tableload.operators.duplicates import merge_duplicates, same_code
from tableload.operators.extract import rows_with_references
from tableload.operators.id_space import free_ranges
from tableload.operators.ids import IdRangeError
from tableload.operators.reconcile import values_not_stored
from tableload.operators.text_limits import too_long_texts, within_limits
from tableload.plans import loads, reset
from tableload.plans.renumber import id_maps, renumbered
from tableload.plans.target import TargetSchema
from tableload.sources.scratch import new_work_dir
from tableload.sources.store import Store
from tableload.sources.tables import read_table
from tableload.spec import Catalog

#: Characters that text columns of the limited spring table take.
SPRING_TEXT_LIMITS = {"code": 16, "name": 16, "municipality": 20, "remarks": 1024}


def free_id_ranges(spark: SparkSession, base: str) -> DataFrame:
    """The surrogate ids that neither the schema's tables nor its feeds use, as ranges to hand out again."""
    return free_ranges([read_table(spark, base, t) for t in (*register.ID_TABLES, *register.FEEDS)])


def spring_overflow_ends(spark: SparkSession, base: str) -> DataFrame:
    """Where each spring's overflow ends up, with the cycles and unknown springs on the way."""
    found = chain_ends(read_table(spark, base, "spring"), "t_id", "overflow_to")
    return found.select(F.col("id").alias("t_id"), "ending", F.col("last").alias("last_spring"), F.col("passed").alias("springs_passed"))


def load_springs_with_limits(spark: SparkSession, base: str, limits: Mapping[str, int]) -> tuple[TargetSchema, DataFrame]:
    """(target schema, values that are too long) after loading spring into an empty table with limited texts.

    A single value that is too long refuses the load.
    """
    cat = register.catalog(spark, base)
    copy = Catalog({t: cat[t] for t in ("spring", *register.REGISTRIES)})
    schema = TargetSchema.create(spark, new_work_dir(spark, "text_limits"), copy, {},
                                 read_table(spark, base, "dataset_defs"), read_table(spark, base, "basket_defs"))
    springs = register.target_table(spark, base, cat, "spring")
    refused = too_long_texts(springs, limits)
    if not checks.any_rows(refused):
        loads.append_checked(schema, within_limits(springs, limits), "spring")
    return schema, refused


def append_springs_with_text_limits(spark: SparkSession, base: str, limits: Mapping[str, int] = SPRING_TEXT_LIMITS) -> DataFrame:
    """Every text of spring that is too long for a target with limited columns; without any, the springs are loaded."""
    return load_springs_with_limits(spark, base, limits)[1]


def reload_with_new_ids(schema: TargetSchema, models: Mapping[str, DataFrame], dataset_defs: DataFrame, basket_defs: DataFrame,
                        starting_value: int = 1) -> dict[str, DataFrame]:
    """Reset ``schema`` and load ``models``, parents first, with ids that the schema draws; per table its rows with ``old_t_id``.

    The ids of the models only link their rows. All models are checked before anything is
    cleared; a broken rule raises :class:`tableload.plans.reset.RefusedLoad`.
    """
    if starting_value < 1:
        raise IdRangeError(f"ids start at 1 or above, not {starting_value}")
    parents = {t: schema.read(t) for t in schema.catalog.names()} | dict(models)
    parents |= {registry.DATASET_TABLE: registry.dataset_rows(dataset_defs), registry.BASKET_TABLE: registry.basket_rows(basket_defs)}
    broken = [f"{t}: {rule}" for t, rows in models.items() for rule in reset.catalog_violations(rows, schema.catalog[t], parents)]
    if broken:
        raise reset.RefusedLoad("models break the catalog: " + "; ".join(broken))
    start = max(starting_value, reset.reset_schema(schema, dataset_defs, basket_defs))
    maps, next_id = id_maps(models, schema.catalog, start)
    state, tables, out = schema.state(), {}, {}
    for name, rows in models.items():
        out[name] = schema.spark.read.parquet(schema.store.write_segment(renumbered(name, rows, maps, schema.catalog, "old_t_id"), f"{name}_by_old_id"))
        segment = schema.store.write_segment(out[name].drop("old_t_id"), name)
        tables[name] = Store.entry(schema.catalog[name].schema, [segment])
    schema.store.commit(state, tables=tables, next_id=next_id)
    return out


def reload_schema_with_new_ids(spark: SparkSession, base: str, starting_value: int = 1) -> DataFrame:
    """Rebuild the target schema from its own rows as finished models, with new ids throughout; old and new id of every row."""
    cat = register.catalog(spark, base)
    models = {t: register.target_table(spark, base, cat, t) for t in register.DATA_TABLES}
    schema = register.open_schema(spark, base, "new_ids", cat)
    try:
        loaded = reload_with_new_ids(schema, models, read_table(spark, base, "dataset_defs"), read_table(spark, base, "basket_defs"), starting_value)
    except reset.RefusedLoad:
        return spark.createDataFrame([], "table_name string, old_t_id bigint, t_id bigint, spring_ref bigint")
    parts = [rows.select(F.lit(t).alias("table_name"), "old_t_id", "t_id", F.col("overflow_to" if t == "spring" else "spring_ref").alias("spring_ref"))
             for t, rows in loaded.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reconcile_measurement_feed(spark: SparkSession, base: str) -> DataFrame:
    """The values of measurement_feed that measurement lacks after merging it, each with the batch to send again."""
    schema = register.merged_measurements(spark, base, "reconcile_measurements")
    delivered = conform(read_table(spark, base, "measurement_feed"), schema.catalog["measurement"], ("received_at",), carry=("batch_no",))
    return values_not_stored(delivered, schema.read("measurement"), register.FEED_KEYS["measurement_feed"], "batch_no")


def extract_dataset(spark: SparkSession, base: str, label: str) -> tuple[str, DataFrame]:
    """(folder, rows taken) after writing the dataset ``label`` and everything it refers to as tables that load by themselves.

    An unknown label raises :class:`LookupError`.
    """
    dataset = read_table(spark, base, "dataset_defs").filter(F.col("label") == label).select("t_id").distinct()
    if not checks.any_rows(dataset):
        raise LookupError(f"no dataset is labelled {label!r}")
    schema = register.open_schema(spark, base, "extract_dataset")
    tables = {t: schema.read(t) for t in (*register.REGISTRIES, *register.DATA_TABLES)}
    baskets = tables[registry.BASKET_TABLE].join(dataset.withColumnRenamed("t_id", "dataset"), "dataset", "left_semi").select("t_id")
    inside = baskets.select(F.col("t_id").alias("t_basket"))
    own = {registry.DATASET_TABLE: dataset, registry.BASKET_TABLE: baskets}
    own |= {t: tables[t].join(inside, "t_basket", "left_semi").select("t_id") for t in register.DATA_TABLES}
    taken, folder = rows_with_references(tables, schema.catalog, own), new_work_dir(spark, "extracted")
    for name, rows in tables.items():
        rows.join(taken.filter(F.col("table_name") == name), "t_id", "left_semi").select(*rows.columns).write.parquet(f"{folder}/{name}.parquet")
    return folder, taken


def extract_dataset_with_references(spark: SparkSession, base: str, label: str = "ds_003") -> DataFrame:
    """The rows handed over with one dataset: its own, and those of others that they refer to."""
    return extract_dataset(spark, base, label)[1]


def merge_springs_entered_twice(schema: TargetSchema) -> DataFrame:
    """Merge the springs of ``schema`` whose codes differ in case or outer blanks only; returns the groups left as they were.

    Springs, captures and readings change in one commit.
    """
    state = schema.state()
    children = {"capture": (schema.read("capture", state), "spring_ref", ["capture_no"]), "measurement": (schema.read("measurement", state), "spring_ref", ["measured_at"])}
    springs, moved, refused = merge_duplicates(schema.read("spring", state), same_code(F.col("code")), "overflow_to", children)
    tables = {t: Store.entry(schema.catalog[t].schema, [schema.store.write_segment(rows, t)]) for t, rows in {"spring": springs, **moved}.items()}
    schema.store.commit(state, tables=tables)
    return refused


def merge_duplicate_springs(spark: SparkSession, base: str) -> DataFrame:
    """spring after merging spring_feed, and then the springs that stand in it twice under variants of one code."""
    schema, _ = register.merged_springs(spark, base, "merge_duplicates", keep=("t_id", "valid_from"))
    merge_springs_entered_twice(schema)
    return schema.read("spring")


def latest_valid_readings(feed: DataFrame, baskets: DataFrame, springs: DataFrame) -> DataFrame:
    """``feed`` as a finished measurement model: per reading the rows of its last batch, without rows that measurement can't take.

    Left out are rows without quality and rows whose basket or spring is NULL or unknown.
    Rows that are equal but for their batch data count once.
    """
    valid = feed.filter("quality is not null")
    for column, known in (("t_basket", baskets), ("spring_ref", springs)):
        valid = valid.join(known.select(F.col("t_id").alias(column)), column, "left_semi")
    last = F.max("batch_no").over(Window.partitionBy(*register.FEED_KEYS["measurement_feed"]))
    return valid.withColumn("last_batch", last).filter(F.col("batch_no").eqNullSafe(F.col("last_batch"))).drop("last_batch", *register.FEEDS["measurement_feed"][1]).distinct()


def replace_measurement_from_models(spark: SparkSession, base: str) -> DataFrame:
    """measurement after its rows were replaced by a model built from measurement_feed; unchanged if that is refused."""
    schema = register.open_schema(spark, base, "replace_measurement")
    model = latest_valid_readings(read_table(spark, base, "measurement_feed"), read_table(spark, base, "basket_defs"), schema.read("spring"))
    # Written once, so the checks and the load see the same rows.
    model = spark.read.schema(model.schema).parquet(schema.store.write_segment(model, "measurement_model"))
    try:
        if checks.any_rows(checks.duplicate_keys(model.filter("t_id is not null"), ["t_id"])):
            raise reset.RefusedLoad("the model repeats a t_id")
        loads.replace_table(schema, model, "measurement", register.measurement_id_order())
    except reset.RefusedLoad:
        pass
    return schema.read("measurement")
