"""Reconciling deliveries, extracting datasets and merging duplicates, against plain models."""

import os

import pytest
from pyspark.sql import functions as F

from tableload.jobs import register, upkeep
from tableload.operators.duplicates import merge_duplicates, same_code
from tableload.operators.reconcile import values_not_stored

from . import bruteforce


def same(a, b):
    return a == b or (a != a and b != b)


def plain_missing(feed, stored, key, columns):
    held = {tuple(r[k] for k in key): r for r in stored}
    latest = {}
    for r in feed:
        for c in columns:
            if r[c] is not None:
                latest.setdefault((tuple(r[k] for k in key), c), {}).setdefault(r["batch_no"], []).append(r[c])
    out = set()
    for (k, c), batches in latest.items():
        row = held.get(k) if None not in k else None
        if row is None or not any(row[c] is not None and same(row[c], v) for v in batches[max(batches)]):
            out.add((*k, c, max(batches), row is not None))
    return out


def test_values_not_stored_on_odd_rows(spark):
    nan = float("nan")
    feed = [(1, 1, "a", 1.0), (2, 1, "b", None), (2, 1, "c", None), (1, 2, "x", nan), (3, None, "n", 2.0), (3, None, None, 3.0), (1, 3, None, None), (2, 4, "q ", 0.0)]
    stored = [(1, "c", 2.0), (2, "x", nan), (4, "q", None), (9, "z", 1.0)]
    got = values_not_stored(spark.createDataFrame(feed, "batch_no long, k long, t string, v double"), spark.createDataFrame(stored, "k long, t string, v double"), ["k"], "batch_no")
    rows = [dict(zip(("batch_no", "k", "t", "v"), r, strict=True)) for r in feed]
    expected = plain_missing(rows, [dict(zip("ktv", r, strict=True)) for r in stored], ["k"], "ktv")
    assert set(map(tuple, got.collect())) == expected and (1, "v", 1, True) in expected and (None, "v", 3, False) in expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_delivered_readings_are_reconciled(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    feed, columns = bruteforce.rows(base, "measurement_feed"), bruteforce.MEASUREMENT_COLS
    expected = plain_missing(feed, bruteforce.upsert_measurements(base), ["spring_ref", "measured_at"], columns)
    # Ids drawn by the load differ from none that was delivered.
    got = upkeep.reconcile_measurement_feed(spark, base).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def plain_extract(base, label):
    rows = {t: {r["t_id"]: r for r in bruteforce.rows(base, f)} for t, f in {
        "t_ili2db_dataset": "dataset_defs", "t_ili2db_basket": "basket_defs", "spring": "spring", "capture": "capture", "measurement": "measurement"}.items()}
    refs = {"t_ili2db_basket": {"dataset_t_id": "t_ili2db_dataset"}, "spring": {"t_basket": "t_ili2db_basket", "overflow_to": "spring"}}
    refs |= {t: {"t_basket": "t_ili2db_basket", "spring_ref": "spring"} for t in ("capture", "measurement")}
    dataset = next(i for i, r in rows["t_ili2db_dataset"].items() if r["label"] == label)
    baskets = {i for i, r in rows["t_ili2db_basket"].items() if r["dataset_t_id"] == dataset}
    taken = {("t_ili2db_dataset", dataset): True} | {("t_ili2db_basket", i): True for i in baskets}
    taken |= {(t, i): True for t in register.DATA_TABLES for i, r in rows[t].items() if r["t_basket"] in baskets}
    todo = list(taken)
    while todo:
        t, i = todo.pop()
        for column, parent in refs.get(t, {}).items():
            to = (parent, rows[t][i][column])
            if to[1] in rows[parent] and to not in taken:
                taken[to] = False
                todo.append(to)
    return {(t, i, own) for (t, i), own in taken.items()}


def test_extracted_dataset_is_complete(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    folder, taken = upkeep.extract_dataset(spark, base, "ds_003")
    expected = plain_extract(base, "ds_003")
    got = [tuple(r) for r in taken.collect()]
    assert len(got) == len(expected) and set(got) == expected
    for table in (*register.REGISTRIES, *register.DATA_TABLES):
        written = spark.read.parquet(f"{folder}/{table}.parquet")
        assert {r.t_id for r in written.select("t_id").collect()} == {i for t, i, _ in expected if t == table}
    with pytest.raises(LookupError):
        upkeep.extract_dataset(spark, base, "no such dataset")


def test_duplicates_are_merged_and_references_moved(spark):
    springs = [(1, "A ", None, None), (2, "a", "x", 1), (3, " a", "y", None), (4, "b", None, 3), (5, "B", "z", 4), (6, None, "n", 2), (7, None, "m", 7), (8, " ", "o", None),
               (9, "", "p", 99), (10, "c", None, None), (11, "C", "q", 10), (12, "É", "r", 11), (13, "é", "s", None), (14, "w", "t", None), (14, "w", "t", None)]
    rows = spark.createDataFrame(springs, "t_id long, code string, name string, overflow_to long")
    captures = spark.createDataFrame([(1, 2, 1), (2, 3, 2), (3, 5, None), (4, 4, None), (5, 10, 7), (6, 11, 7), (7, None, 7)], "t_id long, spring_ref long, capture_no int")
    merged, moved, refused = merge_duplicates(rows, same_code(F.col("code")), "overflow_to", {"capture": (captures, "spring_ref", ["capture_no"])})
    expected = {(1, "A ", "x", None), (4, "b", "z", 1), (6, None, "n", 1), *springs[6:]}
    assert set(map(tuple, merged.collect())) == expected and merged.count() == len(expected) + 1
    assert {(r.t_id, r.spring_ref) for r in moved["capture"].collect()} == {(1, 1), (2, 1), (3, 4), (4, 4), (5, 10), (6, 11), (7, None)}
    assert [tuple(r) for r in refused.collect()] == [("c", 10, "capture")]
    again, _, _ = merge_duplicates(merged, same_code(F.col("code")), "overflow_to", {"capture": (moved["capture"], "spring_ref", ["capture_no"])})
    assert set(map(tuple, again.collect())) == expected


def test_no_reference_to_a_merged_spring_is_left(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    schema, _ = register.merged_springs(spark, base, "merge_test", keep=("t_id", "valid_from"))
    before = {r.t_id for r in schema.read("spring").select("t_id").collect()}
    counts = {t: schema.read(t).count() for t in ("capture", "measurement")}
    refused = {r.group_key for r in upkeep.merge_springs_entered_twice(schema).collect()}
    springs = schema.read("spring")
    after = springs.select("t_id", "overflow_to", same_code(F.col("code")).alias("k")).collect()
    gone = before - {r.t_id for r in after}
    assert gone and not gone & {r.overflow_to for r in after}
    left = [r.k for r in after if r.k is not None and r.k not in refused]
    assert len(left) == len(set(left))
    for t, n in counts.items():
        refs = [r.spring_ref for r in schema.read(t).select("spring_ref").collect()]
        assert len(refs) == n and not gone & set(refs)


def plain_replaced(base):
    """measurement after the replace, as (columns without t_id) -> t_id; None if the model is refused."""
    baskets, springs = ({r["t_id"] for r in bruteforce.rows(base, t)} for t in ("basket_defs", "spring"))
    valid = [r for r in bruteforce.rows(base, "measurement_feed") if r["t_basket"] in baskets and r["spring_ref"] in springs and r["quality"] is not None]
    last = {}
    for r in valid:
        k = r["spring_ref"], r["measured_at"]
        last[k] = max(last.get(k, r["batch_no"]), r["batch_no"])
    kept = {repr([r[c] for c in bruteforce.MEASUREMENT_COLS]): r for r in valid if r["batch_no"] == last[r["spring_ref"], r["measured_at"]]}.values()
    ids = [r["t_id"] for r in kept if r["t_id"] is not None]
    if len(last) != len(kept) or len(ids) != len(set(ids)):
        return None
    at, out = max([bruteforce.start_counter(base), *(i + 1 for i in ids)]), {}
    for r in sorted(kept, key=lambda r: (r["spring_ref"], r["measured_at"])):
        out[r["spring_ref"], r["measured_at"]] = (at if r["t_id"] is None else r["t_id"], r["flow_lpm"], r["remarks"])
        at += r["t_id"] is None
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_measurements_are_replaced_by_the_model(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    expected = plain_replaced(base)
    if expected is None:
        expected = {(r["spring_ref"], r["measured_at"]): (r["t_id"], r["flow_lpm"], r["remarks"]) for r in bruteforce.rows(base, "measurement")}
    got = upkeep.replace_measurement_from_models(spark, base).collect()
    assert len(got) == len(expected)
    assert {repr(((r.spring_ref, r.measured_at), (r.t_id, r.flow_lpm, r.remarks))) for r in got} == {repr(i) for i in expected.items()}


def test_model_keeps_the_last_valid_batch(spark):
    # (batch, spring, time, basket, quality); basket 9 and spring 8 are unknown.
    feed = [(1, 1, 1, 1, "ok"), (2, 1, 1, 1, "ok"), (2, 1, 1, 1, "ok"), (3, 1, 1, 9, "ok"), (4, 1, 1, 1, None), (1, 1, 2, 1, "a"), (1, 1, 2, 1, "b"), (1, 8, 1, 1, "ok"), (1, None, 1, 1, "ok")]
    rows = spark.createDataFrame(feed, "batch_no long, spring_ref long, measured_at long, t_basket long, quality string").withColumn("received_at", F.monotonically_increasing_id())
    ids = spark.createDataFrame([(1,)], "t_id long")
    got = upkeep.latest_valid_readings(rows, ids, ids).select("spring_ref", "measured_at", "quality").collect()
    assert sorted(map(tuple, got)) == [(1, 1, "ok"), (1, 2, "a"), (1, 2, "b")]
