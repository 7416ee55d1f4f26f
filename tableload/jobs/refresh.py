"""Bringing the whole register up to date, and telling afterwards what was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.jobs import register
from tableload.operators.ids import next_id_value
from tableload.plans import changes, loads, reset
from tableload.plans.target import TargetSchema
from tableload.sources.tables import read_table

#: What pairs a table's rows before and after a refresh.
ROW_KEYS = {"spring": ("t_id",), "capture": register.FEED_KEYS["capture_feed"], "measurement": register.FEED_KEYS["measurement_feed"]}


def refresh_register(spark: SparkSession, base: str) -> tuple[TargetSchema, DataFrame]:
    """(target schema, report) after merging springs, replacing captures and merging readings.

    Parents load before children, each feed on the schema that the one before left, and
    all ids come from one counter above every id in the tables and the feeds. A rejected
    batch or a refused snapshot changes nothing and does not hold up the other loads.
    The report has a row per table: its rows, what changed, and what was refused. Changes
    of springs and readings come from the merges' own records, so the tables are not
    compared as a whole.
    """
    schema = register.open_schema(spark, base, "refresh")
    state = schema.state()
    counter = next_id_value([read_table(spark, base, f).select("t_id") for f in register.FEEDS], schema.counter(state))
    state = schema.store.commit(state, next_id=counter)
    captures = schema.read("capture", state)

    _, springs = register.merged_springs(spark, base, "refresh_springs", keep=("t_id", "valid_from"), schema=schema, keep_changes=True)
    refused = {"spring": springs.filter("not accepted").count(), "capture": 0}
    try:
        loads.replace_table(schema, read_table(spark, base, "capture_feed"), "capture", register.capture_id_order())
    except reset.RefusedLoad:
        refused["capture"] = 1
    register.merged_measurements(spark, base, "refresh_readings", schema=schema, keep_changes=True)
    refused["measurement"] = loads.recorded_verdicts(schema, "refresh_readings").filter("not accepted").count()

    changed = {t: changes.net_changes(changes.recorded(schema, job, t), ROW_KEYS[t])
               for t, job in (("spring", "refresh_springs"), ("measurement", "refresh_readings"))}
    changed["capture"] = changes.between(captures, schema.read("capture"), ROW_KEYS["capture"])
    next_id, report = schema.counter(), None
    for table in register.DATA_TABLES:
        line = changes.change_counts(changed[table]).select(
            F.lit(table).alias("table_name"), F.lit(schema.read(table).count()).cast("long").alias("rows"), "inserted", "updated", "deleted",
            F.lit(refused[table]).cast("long").alias("refused"), F.lit(next_id).cast("long").alias("next_id"))
        report = line if report is None else report.unionByName(line)
    return schema, report


def load_all_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Per table what one refresh from all three feeds changed and refused, with the next free id."""
    return refresh_register(spark, base)[1]


def load_history(spark: SparkSession, base: str) -> DataFrame:
    """The loads that a schema has taken, read back from it: the capture snapshot, then the accepted batches of readings."""
    schema = register.merged_captures(spark, base, "upsert_capture_snapshot")
    register.appended_measurements(spark, base, "append_measurement_feed", schema=schema)
    return loads.recorded_loads(schema)
