"""The versioned store (commits, conflicts, stops), plan shapes, and properties
of the upsert and the id numbering."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.jobs import register
from tableload.operators import ids, merge
from tableload.plans import loads
from tableload.plans.reset import RefusedLoad
from tableload.plans.target import TargetSchema
from tableload.sources.scratch import new_work_dir
from tableload.spec import Catalog, TableSpec

from .frames import assert_same, spark_bag

KV = T.StructType([T.StructField("k", T.LongType()), T.StructField("a", T.StringType()),
                   T.StructField("b", T.LongType())])
KV_SPEC = TableSpec("kv", KV, id_col=None)


def test_refused_replace_changes_nothing(spark, sf001):
    schema = register.open_schema(spark, sf001, "refused")
    before = schema.state()
    bad = register.read_table(spark, sf001, "capture_feed").withColumn("t_basket", F.lit(None).cast("bigint"))
    with pytest.raises(RefusedLoad):
        loads.replace_table(schema, bad, "capture", register.capture_id_order())
    after = schema.state()
    assert after.version == before.version
    assert schema.read("capture").count() == register.read_table(spark, sf001, "capture").count()


def test_referenced_table_cannot_be_replaced(spark, sf001):
    schema = register.open_schema(spark, sf001, "referenced")
    with pytest.raises(RefusedLoad, match="capture.spring_ref"):
        loads.replace_table(schema, register.read_table(spark, sf001, "spring_feed"), "spring",
                            register.spring_id_order(), metadata=("batch_no", "extracted_at"))


def test_stopped_load_keeps_previous_version_readable(spark, sf001):
    schema = register.open_schema(spark, sf001, "stopped")
    feed = register.read_table(spark, sf001, "measurement_feed")
    with pytest.raises(loads.JobStopped):
        loads.append_feed(schema, feed, "measurement", "append", ("batch_no", "received_at"),
                          register.measurement_id_order(), stop=loads.StopAt(0, during_write=True))
    assert schema.read("measurement").count() == register.read_table(spark, sf001, "measurement").count()
    loads.append_feed(schema, feed, "measurement", "append", ("batch_no", "received_at"),
                      register.measurement_id_order())
    again = schema.state().version
    loads.append_feed(schema, feed, "measurement", "append", ("batch_no", "received_at"),
                      register.measurement_id_order())
    assert schema.state().version == again


def _append(schema, feed, **kw):
    rows = loads.append_feed(schema, feed, "measurement", "append", ("batch_no", "received_at"),
                             register.measurement_id_order(), **kw).collect()
    return sorted((r.batch_no, r.rows, r.accepted, tuple(r.rules)) for r in rows)


def test_commits_of_few_batches_give_the_same_result(spark, sf001):
    feed = register.read_table(spark, sf001, "measurement_feed")
    one, many = (register.open_schema(spark, sf001, name) for name in ("at_once", "in_parts"))
    assert _append(one, feed) == _append(many, feed, batches_per_commit=2)
    assert many.state().version > one.state().version
    assert_same(spark_bag(one.read("measurement")), spark_bag(many.read("measurement")))


def test_late_rows_of_a_settled_batch_are_refused(spark, sf001):
    feed = register.read_table(spark, sf001, "measurement_feed")
    last = feed.agg(F.max("batch_no")).first()[0]
    half = F.pmod(F.xxhash64("spring_ref", "measured_at"), F.lit(2)) == 0
    schema = register.open_schema(spark, sf001, "late")
    first = feed.filter((F.col("batch_no") < last) | half)
    _append(schema, first)
    version = schema.state().version
    _append(schema, first)  # the same delivery again changes nothing
    with pytest.raises(loads.LateRowsError, match=str(last)):
        _append(schema, feed.filter((F.col("batch_no") == last) & ~half))
    assert schema.state().version == version


def test_rows_with_null_keys_stay_out_of_the_merge_join(spark):
    target = spark.createDataFrame([(None, "old", 1), (1, "old", 1)], KV)
    feed = spark.createDataFrame([(None, "new", None), (1, None, 2)], KV)
    out = merge.upsert(target, feed, KV_SPEC, on="k")
    assert _plan(out).count("isnotnull(k") >= 2
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(None, "old", 1), (None, "new", None), (1, "old", 2)], key=str)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for job in (register.duplicate_keys_spring_feed, register.orphan_baskets, register.capture_snapshot_diff,
                register.t_id_collisions_across_tables, register.conform_spring_feed):
        text = _plan(job(spark, sf001))
        assert "PythonUDF" not in text and "EvalPython" not in text
    text = _plan(register.duplicate_keys_spring_feed(spark, sf001))
    assert "ReadSchema: struct<batch_no:bigint,code:string>" in text
    assert "partial_count" in text


def test_small_feed_merge_does_not_shuffle_the_target(spark):
    target = spark.range(0, 10000).select(F.col("id").alias("k"), F.lit("x").alias("a"), F.col("id").alias("b"))
    feed = spark.createDataFrame([(1, "y", None), (20000, "z", 5)], KV)
    out = merge.upsert(target, feed, KV_SPEC, on="k", small_incoming=True, check=False)
    text = _plan(out)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert {r.k: (r.a, r.b) for r in out.filter("k in (1, 20000)").collect()} == {1: ("y", 1), 20000: ("z", 5)}


def test_id_numbering_never_uses_one_partition(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    numbered, _ = ids.dense_index(df, ["k"])
    assert "SinglePartition" not in _plan(numbered)


rows_strategy = st.lists(
    st.tuples(st.integers(0, 30), st.one_of(st.none(), st.sampled_from(["", "a", "b"])),
              st.one_of(st.none(), st.integers(-5, 5))), max_size=25)


@settings(max_examples=12, deadline=None)
@given(target=rows_strategy, feed=rows_strategy)
def test_upsert_never_erases_and_is_idempotent(spark, target, feed):
    target = list({r[0]: r for r in target}.values())
    feed = list({r[0]: r for r in feed}.values())
    t = spark.createDataFrame(target, KV)
    f = spark.createDataFrame(feed, KV)
    once = merge.upsert(t, f, KV_SPEC, on="k")
    got = {r.k: (r.a, r.b) for r in once.collect()}
    for k, a, b in target:
        if a is not None:
            assert got[k][0] is not None
        if b is not None:
            assert got[k][1] is not None
    twice = {r.k: (r.a, r.b) for r in merge.upsert(once, f, KV_SPEC, on="k").collect()}
    assert twice == got and len(got) == len({r[0] for r in target} | {r[0] for r in feed})


@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.integers(-1000, 1000), unique=True, max_size=60), parts=st.integers(1, 9),
       start=st.integers(1, 10**12))
def test_ids_are_gapless_and_do_not_depend_on_partitioning(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    out, nxt = ids.assign_ids(df, ["k"], start=start, only_missing=False, partitions=parts)
    got = {r.k: r.t_id for r in out.collect()}
    assert got == {k: start + i for i, k in enumerate(sorted(keys))} and nxt == start + len(keys)


def test_data_dir_is_taken_from_the_environment(data_dir):
    assert os.path.isdir(os.path.join(data_dir, "sf0.01"))


def test_changed_values_of_a_settled_batch_are_refused(spark, sf001):
    feed = register.read_table(spark, sf001, "measurement_feed")
    corrected = feed.withColumn("remarks", F.lit("corrected"))
    appended = register.open_schema(spark, sf001, "changed_append")
    _append(appended, feed)
    with pytest.raises(loads.LateRowsError):
        _append(appended, corrected)
    merged = register.merged_measurements(spark, sf001, "changed_upsert")
    register.merged_measurements(spark, sf001, "changed_upsert", schema=merged, feed=feed)
    with pytest.raises(loads.LateRowsError):
        register.merged_measurements(spark, sf001, "changed_upsert", schema=merged, feed=corrected)


ITEM = T.StructType([T.StructField("t_id", T.LongType()), T.StructField("code", T.StringType()), T.StructField("name", T.StringType())])


@pytest.fixture
def items(spark):
    """A schema with the items c1 to c9, whose ids are 1 to 9."""
    schema = TargetSchema.create(spark, new_work_dir(spark, "items"), Catalog({"item": TableSpec("item", ITEM, ("t_id",), {"code": ("code",)})}), {})
    loads.append_checked(schema, spark.createDataFrame([(i, f"c{i}", "old") for i in range(1, 10)], ITEM), "item")
    return schema


def test_many_batches_that_move_ids_share_one_commit(spark, items):
    moves = [(1, 50, "c1", None),  # leaves id 1
             (2, 1, "c2", None),  # takes it
             (3, 50, "c3", None),  # held by c1 now
             (4, 2, "c4", None), (4, 4, "c5", None),  # c4 leaves its id to c5 in the same batch
             (5, 1, "c1", None), (5, 50, "c2", None),  # both change places
             (6, None, "new", "first"), (7, 60, "new", None), (8, 60, "c6", None)]
    feed = spark.createDataFrame([*moves, *((b, None, "c9", f"name {b}") for b in range(9, 300))], "batch_no long, t_id long, code string, name string")
    version = items.state().version
    verdicts = loads.upsert_feed(items, feed, loads.UpsertRules("item", ("code",), id_order=(F.col("code"),)), "items")
    assert items.state().version == version + 1
    assert sorted(r.batch_no for r in verdicts.filter("not accepted").collect()) == [3, 8]
    assert {r.code: (r.t_id, r.name) for r in items.read("item").collect()} == {
        "c1": (1, "old"), "c2": (50, "old"), "c3": (3, "old"), "c4": (2, "old"), "c5": (4, "old"), "c6": (6, "old"),
        "c7": (7, "old"), "c8": (8, "old"), "c9": (9, "name 299"), "new": (60, "first")}


def test_many_appended_batches_share_one_commit(spark, items):
    # Every batch brings the key of the one before again, so every other one is refused.
    feed = spark.createDataFrame([(b, None, f"n{b + i}", None) for b in range(250) for i in (0, 1)], "batch_no long, t_id long, code string, name string")
    version = items.state().version
    verdicts = loads.append_feed(items, feed, "item", "items", (), ("code",))
    assert items.state().version == version + 1
    assert {r.batch_no for r in verdicts.filter("accepted").collect()} == set(range(0, 250, 2))
    assert items.read("item").agg(F.count("*"), F.countDistinct("t_id"), F.max("t_id")).first() == (259, 259, 259)


def _overlapping(spark):
    """Batches 0 to 7, each bringing the second code of the one before again."""
    return spark.createDataFrame([(b, None, f"n{b + i}", None) for b in range(8) for i in (0, 1)],
                                 "batch_no long, t_id long, code string, name string")


def _ids_of_new(schema):
    return {r.code: r.t_id for r in schema.read("item").filter("code not like 'c%'").collect()}


def test_restarted_append_checks_the_stored_table_once(spark, items, monkeypatch):
    settled, resolve = [], loads.batch_append.resolve
    monkeypatch.setattr(loads.batch_append, "resolve", lambda *a: settled.append(a) or resolve(*a))
    for stop in (loads.StopAt(1, during_write=True), loads.StopAt(1)):
        with pytest.raises(loads.JobStopped):
            loads.append_feed(items, _overlapping(spark), "item", "items", (), ("code",), batches_per_commit=2, stop=stop)
    verdicts = loads.append_feed(items, _overlapping(spark), "item", "items", (), ("code",), batches_per_commit=2)
    assert len(settled) == 1
    assert [(r.batch_no, r.accepted, r.next_id) for r in verdicts.orderBy("batch_no").collect()] == [
        (b, b % 2 == 0, 12 + b // 2 * 2) for b in range(8)]
    assert _ids_of_new(items) == {f"n{i}": 10 + i for i in range(8)}


@pytest.mark.parametrize("change, expected", [
    ("another load", {"n4": 500, "n2": 501, "n3": 502, "n5": 503, "n6": 504, "n7": 505, "n8": 506}),
    ("batch withdrawn", {"n3": 12, "n4": 13, "n5": 14, "n6": 15, "n7": 16, "n8": 17}),
    ("batch added", {"n2": 41, "n3": 42, "n4": 43, "n5": 44, "n6": 45, "n7": 46, "late": 40}),
])
def test_restarted_append_settles_again_what_changed(spark, items, change, expected):
    feed = _overlapping(spark)
    with pytest.raises(loads.JobStopped):
        loads.append_feed(items, feed, "item", "items", (), ("code",), batches_per_commit=2, stop=loads.StopAt(1))
    if change == "another load":
        loads.append_checked(items, spark.createDataFrame([(500, "n4", None)], ITEM), "item")
    elif change == "batch withdrawn":
        feed = feed.filter("batch_no <> 2")
    else:
        feed = feed.unionByName(spark.createDataFrame([(8, 40, "late", None)], feed.schema))
    loads.append_feed(items, feed, "item", "items", (), ("code",), batches_per_commit=2)
    assert _ids_of_new(items) == {"n0": 10, "n1": 11, **expected}
