"""Recorded changes of batch-wise upserts, against row-by-row models of the loads."""

import os

import pytest
from pyspark.sql import functions as F

from tableload.jobs import history, register
from tableload.plans import changes

from . import bruteforce
from .frames import assert_same, dict_bag, norm, spark_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def model_changes(states, key, columns):
    """(batch, key, changed columns, row) from the tables after every batch."""
    out = []
    for (_, old), (batch, new) in zip(states, states[1:], strict=False):
        before = {r[key]: r for r in old}
        for r in new:
            was = before.get(r[key])
            changed = [c for c in columns if was is not None and norm(was[c]) != norm(r[c])]
            if was is None or changed:
                out.append((batch, "updated" if was else "inserted", tuple(changed), *(r[c] for c in columns)))
    return out


def test_spring_changes_match_the_row_model(spark, base):
    states = []
    bruteforce.upsert_springs(base, ("t_id", "valid_from"), states)
    expected = model_changes(states, "t_id", bruteforce.SPRING_COLS)
    got = history.spring_change_feed(spark, base)
    names = ["batch_no", "change", "changed_columns", *bruteforce.SPRING_COLS]
    assert_same(spark_bag(got), dict_bag([dict(zip(names, r, strict=True)) for r in expected], names))


def test_measurement_is_restored_to_any_batch(spark, base):
    states = []
    bruteforce.upsert_measurements(base, states)
    batches = [b for b, _ in states[1:]]
    middle = (len(batches) - 1) // 2
    assert history.middle_batch(register.read_table(spark, base, "measurement_feed")) == batches[middle]
    schema = register.merged_measurements(spark, base, "restore", keep_changes=True)
    for k in (len(batches) - 1, middle, 0):
        changes.restore_before(schema, "measurement", "restore", history.READING_KEY, batches[k])
        assert_same(spark_bag(schema.read("measurement")), dict_bag(states[k][1], bruteforce.MEASUREMENT_COLS))


def test_an_unknown_batch_restores_nothing(spark, base):
    schema = register.merged_measurements(spark, base, "restore", keep_changes=True)
    version, counter = schema.state().version, schema.counter()
    with pytest.raises(ValueError, match="no batch -7"):
        changes.restore_before(schema, "measurement", "restore", ["spring_ref", "measured_at"], -7)
    assert (schema.state().version, schema.counter()) == (version, counter)


def test_restored_batches_can_be_sent_again(spark, base):
    schema = register.merged_measurements(spark, base, "again", keep_changes=True)
    after, counter = spark_bag(schema.read("measurement").drop("t_id")), schema.counter()
    feed = register.read_table(spark, base, "measurement_feed")
    middle = history.middle_batch(feed)
    changes.restore_before(schema, "measurement", "again", ["spring_ref", "measured_at"], middle)
    assert schema.counter() == counter and schema.read("measurement").agg(F.max("t_id")).first()[0] < counter
    register.merged_measurements(spark, base, "again", schema=schema, keep_changes=True)
    assert_same(spark_bag(schema.read("measurement").drop("t_id")), after)


def test_changes_applied_to_the_old_table_give_the_new_one(spark, base):
    schema = register.merged_measurements(spark, base, "apply", keep_changes=True, batches_per_commit=7)
    log = changes.recorded(schema, "apply", "measurement")
    old = register.read_table(spark, base, "measurement")
    keys = ["spring_ref", "measured_at"]
    assert_same(spark_bag(changes.apply_changes(old, log, keys)), spark_bag(schema.read("measurement")))
    assert_same(spark_bag(changes.take_back(schema.read("measurement"), log, keys)), spark_bag(old))


def test_streamed_changes_are_those_of_the_row_model(spark, data_dir):
    base, states = os.path.join(data_dir, "sf0.01"), []
    bruteforce.upsert_measurements(base, states)
    before = {(r["spring_ref"], r["measured_at"]): r for r in states[0][1]}
    expected = []
    for batch, table in states[1:]:
        now = {(r["spring_ref"], r["measured_at"]): r for r in table}
        expected += [{"batch_no": batch, "change": "updated" if k in before else "inserted", **r} for k, r in now.items()
                     if k not in before or norm(list(before[k].values())) != norm(list(r.values()))]
        before = now
    assert_same(spark_bag(history.stream_reading_changes(spark, base)), dict_bag(expected, ["batch_no", "change", *bruteforce.MEASUREMENT_COLS]))
