"""One run over all feeds, and the record of loads, against plain models."""

import os
from collections import Counter

import pytest

from tableload.jobs import refresh, register
from tableload.plans import changes, loads

from . import bruteforce
from .frames import assert_same, norm, spark_bag

CAPTURE_KEY = ("spring_ref", "capture_no")
FEEDS = ("spring_feed", "capture_feed", "measurement_feed")


def counts(before, after, key):
    old, new = ({tuple(r[k] for k in key): {c: norm(v) for c, v in r.items()} for r in rows} for rows in (before, after))
    assert len(old) == len(before) and len(new) == len(after)
    return len(after), len(new.keys() - old.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys()), len(old.keys() - new.keys())


def first_free(base, feeds):
    return max([bruteforce.start_counter(base), *(r["t_id"] + 1 for f in feeds for r in bruteforce.rows(base, f) if r["t_id"] is not None)])


def plain_captures(base, springs, counter):
    """(captures after the snapshot, whether it was refused, counter)"""
    stored, snapshot = bruteforce.rows(base, "capture"), bruteforce.rows(base, "capture_feed")
    baskets = {r["t_id"] for r in bruteforce.rows(base, "basket_defs")}
    keys, ids = Counter(tuple(r[k] for k in CAPTURE_KEY) for r in snapshot), Counter(r["t_id"] for r in snapshot if r["t_id"] is not None)
    known = all(r["t_basket"] in baskets and r["spring_ref"] in springs and r["capture_no"] is not None for r in snapshot)
    if not known or max([*keys.values(), *ids.values()], default=0) > 1:
        return stored, True, counter
    out = []
    for r in sorted(snapshot, key=lambda r: tuple(r[k] for k in CAPTURE_KEY)):
        row = {c: r.get(c) for c in stored[0]}
        row["built_year"] = None if row["built_year"] is None else round(row["built_year"])
        if row["t_id"] is None:
            row["t_id"], counter = counter, counter + 1
        out.append(row)
    return out, False, counter


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_all_feeds_in_one_run(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    start = first_free(base, FEEDS)
    states = []
    springs, verdicts = bruteforce.upsert_springs(base, ("t_id", "valid_from"), states, start)
    counter = max([start, *(r["t_id"] + 1 for r in springs)])
    ids = {r["t_id"] for r in springs}
    captures, refused, counter = plain_captures(base, ids, counter)
    rejected = []
    readings = bruteforce.upsert_measurements(base, counter=counter, springs=ids, refused=rejected)
    counter = max([counter, *(r["t_id"] + 1 for r in readings)])
    expected = {
        ("spring", *counts(states[0][1], springs, ["t_id"]), sum(not v["accepted"] for v in verdicts.values()), counter),
        ("capture", *counts(bruteforce.rows(base, "capture"), captures, CAPTURE_KEY), int(refused), counter),
        ("measurement", *counts(bruteforce.rows(base, "measurement"), readings, ["spring_ref", "measured_at"]), len(rejected), counter)}
    schema, report = refresh.refresh_register(spark, base)
    assert set(map(tuple, report.collect())) == expected
    for name, rows, columns in (("spring", springs, bruteforce.SPRING_COLS), ("measurement", readings, bruteforce.MEASUREMENT_COLS), ("capture", captures, list(captures[0]))):
        assert_same(spark_bag(schema.read(name).select(*columns)), bruteforce_bag(rows, columns))


def bruteforce_bag(rows, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)


def test_history_of_loads(spark, sf001):
    snapshot, feed = first_free(sf001, ["capture_feed"]), bruteforce.rows(sf001, "measurement_feed")
    captures = {r["t_id"] for r in register.upsert_capture_snapshot(spark, sf001).select("t_id").collect()}
    snapshot = max(snapshot, max(captures) + 1)
    rows = refresh.load_history(spark, sf001).orderBy("load_no").collect()
    _, verdicts = bruteforce.append_measurements(sf001)
    counter = max([snapshot, *(r["t_id"] + 1 for r in feed if r["t_id"] is not None)])
    expected = [(1, "upsert_capture_snapshot", None, ["capture"], snapshot)]
    for b in sorted(b for b, v in verdicts.items() if v["accepted"]):
        counter += sum(r["batch_no"] == b and r["t_id"] is None for r in feed)
        expected.append((len(expected) + 1, "append_measurement_feed", b, ["measurement"], counter))
    assert [(r["load_no"], r["job"], r["batch_no"], r["tables_changed"], r["next_id"]) for r in rows] == expected
    versions = [r["version"] for r in rows]
    assert versions == sorted(versions) and versions[0] < versions[1]


def test_history_is_the_same_after_smaller_commits(spark, sf001):
    schema, _ = register.appended_measurements(spark, sf001, "append", batches_per_commit=3)
    again, _ = register.appended_measurements(spark, sf001, "append")
    mine, whole = (loads.recorded_loads(s).orderBy("load_no").collect() for s in (schema, again))
    assert [r[:1] + r[2:] for r in mine] == [r[:1] + r[2:] for r in whole]
    assert len({r["version"] for r in mine}) > len({r["version"] for r in whole}) == 1


def test_history_of_a_new_schema_is_empty(spark, sf001):
    assert loads.recorded_loads(register.open_schema(spark, sf001, "no_loads")).collect() == []


def test_changes_between_two_states(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1, nan), (2, None), (3, 1.0), (4, 2.0)], "k long, v double")
    new = spark.createDataFrame([(nan, 1), (None, 2), (None, 3), (0.0, 5), (0.0, 6)], "v double, k long")
    assert tuple(changes.change_counts(changes.between(old, new, ["k"])).first()) == (2, 1, 1)
    log = changes.none_of(spark, old.schema)
    assert tuple(changes.change_counts(changes.net_changes(log, ["k"])).first()) == (0, 0, 0)
    # Row 1 is changed and changed back, row 2 is inserted and then changed.
    steps = [(1, (1, 1.0), (1, 2.0)), (2, (1, 2.0), (1, 1.0)), (1, None, (2, 1.0)), (2, (2, 1.0), (2, 3.0)), (2, (3, None), (3, 0.5))]
    log = spark.createDataFrame(steps, log.schema)
    assert tuple(changes.change_counts(changes.net_changes(log, ["k"])).first()) == (1, 1, 0)
