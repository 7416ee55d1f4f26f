"""Merges that rewrite only the partitions they change."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.jobs import history, register
from tableload.plans import loads
from tableload.plans.partition_merge import PartitionMerge
from tableload.plans.target import TargetSchema
from tableload.sources.partitioned import PartitionedTable, by_hash
from tableload.sources.scratch import new_work_dir
from tableload.spec import Catalog, TableSpec

from . import bruteforce
from .frames import assert_same, dict_bag, norm, spark_bag

ITEM = T.StructType([T.StructField("t_id", T.LongType()), T.StructField("code", T.StringType()), T.StructField("name", T.StringType())])


def files_by_part(table):
    rows = table.spark.read.parquet(table.path).select("_part", F.input_file_name()).distinct().collect()
    return {part: {r[1] for r in rows if r[0] == part} for part in {r[0] for r in rows}}


@pytest.fixture
def items(spark):
    """1,000 items in 100 partitions by code."""
    schema = TargetSchema.create(spark, new_work_dir(spark, "items"), Catalog({"item": TableSpec("item", ITEM, ("t_id",), {"code": ("code",)})}), {})
    root = new_work_dir(spark, "buckets")
    table = PartitionedTable(spark, f"{root}/item", ITEM, by_hash(["code"], 100))
    table.write(spark.range(1, 1001).select(F.col("id").alias("t_id"), F.concat(F.lit("c"), "id").alias("code"), F.lit("old").alias("name")))
    return PartitionMerge(schema, table, loads.UpsertRules("item", ("code",), id_order=(F.col("code"),)), root)


FEED = "batch_no long, t_id long, code string, name string"


def test_a_small_feed_rewrites_the_partition_of_its_key_alone(spark, items):
    before = files_by_part(items.table)
    items.merge(spark.createDataFrame([(1, None, "c7", "new"), (2, None, "c8", "old"), (3, 5, "c9", "taken id")], FEED))
    after = files_by_part(items.table)
    own = items.table.parts_of(spark.createDataFrame([("c7",)], "code string"))
    assert len(before) == 100 and {p for p in before if before[p] != after[p]} == set(own)
    assert {r.t_id: r.name for r in items.table.read().collect()} == {i: "new" if i == 7 else "old" for i in range(1, 1001)}
    assert {r.batch_no: r.accepted for r in items.verdicts().collect()} == {1: True, 2: True, 3: False}


def test_a_merge_stopped_while_it_overwrites_is_finished_later(spark, items, monkeypatch):
    feed = spark.createDataFrame([(1, None, "c7", "first"), (2, None, "c7", "second"), (2, None, "x", None)], FEED)
    with monkeypatch.context() as patched:
        patched.setattr(items, "_apply", lambda step: (_ for _ in ()).throw(OSError("the job stops here")))
        with pytest.raises(OSError):
            items.merge(feed, batches_a_step=1)
    assert items.table.read().filter("name = 'first'").count() == 0
    items.merge(feed, batches_a_step=1)
    items.merge(feed)
    assert sorted((r.code, r.t_id, r.name) for r in items.table.read().filter("code in ('c7', 'x')").collect()) == [("c7", 7, "second"), ("x", 1001, None)]
    assert [s.last_batch for s in items.steps()] == [1, 2]


def test_finished_partitions_move_into_the_table_without_a_shuffle(spark, items):
    folder = new_work_dir(spark, "finished")
    items.table.write(items.table.read().withColumn("name", F.lit("new")), f"{folder}/rows")
    spark.sparkContext.setJobGroup("take over", "one stage reads and writes")
    items._apply((0, folder, 1, 1001, False))
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    assert all(len(tracker.getJobInfo(job).stageIds) == 1 for job in tracker.getJobIdsForGroup("take over"))
    assert items.table.read().filter("name = 'new'").count() == 1000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_changed_by_each_batch_match_the_row_model(spark, data_dir, folder):
    base, states, expected = f"{data_dir}/{folder}", [], Counter()
    bruteforce.upsert_measurements(base, states)
    for (_, old), (batch, new) in zip(states, states[1:], strict=False):
        known = {(r["spring_ref"], r["measured_at"]): norm(list(r.values())) for r in old}
        for r in new:
            was = known.get((r["spring_ref"], r["measured_at"]))
            if was != norm(list(r.values())):
                expected[batch, r["measured_at"].date(), "updated" if was else "inserted"] += 1
    merge = history.measurements_by_day(spark, base, "days")
    assert_same(spark_bag(merge.table.read()), dict_bag(states[-1][1], register.catalog(spark, base)["measurement"].columns))
    got = history.days_changed(merge.changes()).collect()
    assert Counter({(r.batch_no, r.day, k): r[k] for r in got for k in ("inserted", "updated") if r[k]}) == expected
