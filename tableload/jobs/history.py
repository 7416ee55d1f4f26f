"""Jobs on what batch-wise loads changed: passing changes on, and taking deliveries back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.jobs import register
from tableload.plans import changes
from tableload.plans.partition_merge import PartitionMerge
from tableload.sources.partitioned import PartitionedTable, by_day
from tableload.sources.scratch import new_work_dir
from tableload.sources.tables import read_table
from tableload.streaming import feeds as streams

READING_KEY = register.FEED_KEYS["measurement_feed"]


def spring_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every spring that a batch of spring_feed inserted or changed, as that batch left it, with the changed columns' names.

    Downstream copies of the register apply these rows by t_id in the order of the batches
    and need not load the whole table again.
    """
    schema, _ = register.merged_springs(spark, base, "spring_changes", keep=("t_id", "valid_from"), keep_changes=True)
    return changes.as_rows(changes.recorded(schema, "spring_changes", "spring"))


def middle_batch(feed: DataFrame) -> int | None:
    """The middle one of the feed's batch numbers, the lower of two; NULL without batches."""
    numbers = feed.select("batch_no").distinct()
    return numbers.agg(F.expr("percentile_disc(0.5) within group (order by batch_no)")).first()[0]


def restore_measurement_before_batch(spark: SparkSession, base: str, batch_no: int | None = None) -> DataFrame:
    """measurement as it was before a faulty batch of measurement_feed (by default the middle one) was merged.

    The whole feed is merged first. Then what that batch and later ones changed is taken
    back from the recorded changes. A feed without batches leaves measurement as it is.
    """
    batch_no = middle_batch(read_table(spark, base, "measurement_feed")) if batch_no is None else batch_no
    schema = register.merged_measurements(spark, base, "restore_measurement", keep_changes=True)
    if batch_no is not None:
        changes.restore_before(schema, "measurement", "restore_measurement", READING_KEY, batch_no)
    return schema.read("measurement")


def measurements_by_day(spark: SparkSession, base: str, name: str, **kw) -> PartitionMerge:
    """measurement kept by day, after merging measurement_feed into it."""
    schema, root = register.open_schema(spark, base, name), new_work_dir(spark, name)
    table = PartitionedTable(spark, f"{root}/measurement", schema.catalog["measurement"].schema, by_day("measured_at"))
    table.write(schema.read("measurement"))
    merge = PartitionMerge(schema, table, register.measurement_rules(), root)
    merge.merge(read_table(spark, base, "measurement_feed"), register.FEEDS["measurement_feed"][1], **kw)
    return merge


def days_changed(log: DataFrame) -> DataFrame:
    """Per batch and day of changed readings, how many are new and how many were there before."""
    new = F.col("before").isNull()
    return log.groupBy("batch_no", F.to_date("after.measured_at").alias("day")).agg(F.count_if(new).alias("inserted"), F.count_if(~new).alias("updated"))


def merge_measurement_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The days that each batch of measurement_feed changes, with its new and changed readings.

    measurement is stored by day and only these days are rewritten, so a few corrections
    don't cost a rewrite of the whole history.
    """
    return days_changed(measurements_by_day(spark, base, "measurement_by_day").changes())


def stream_reading_changes(spark: SparkSession, base: str) -> DataFrame:
    """The readings that each batch inserted or changed while measurement_feed streams in, as the batch left them.

    The changes are recorded in the same commit as the merged readings, so a restart
    neither loses nor repeats one.
    """
    job, feed = "stream_reading_changes", read_table(spark, base, "measurement_feed")
    schema = register.open_schema(spark, base, job)

    def apply(df: DataFrame, epoch: int) -> None:
        register.merged_measurements(spark, base, job, schema=schema, feed=df, whole_feed=feed, keep_changes=True)

    streams.run_until_drained(streams.read_feed_stream(spark, base, "measurement_feed", feed.schema), apply, schema.store.root + "/_stream")
    return changes.as_rows(changes.recorded(schema, job, "measurement")).drop("changed_columns")
