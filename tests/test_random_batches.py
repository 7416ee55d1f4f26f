"""Batch-wise loads on small random feeds built to collide: keys and ids that
recur across batches, ids supplied right where the counter draws, NULLs and
unknown references. Spark's set-wise plans must agree with the row models."""

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tableload.jobs import register

from . import bruteforce
from .frames import assert_same, dict_bag, spark_bag

# Each example runs many Spark jobs, so a failing one is reported as it is, not made smaller.
PHASES = (Phase.explicit, Phase.reuse, Phase.generate)
BASE_TIME = datetime(2024, 1, 1)
SPRINGS = [2000000001, 2000000002, 2000000003]
STORED_IDS = [5000000001, 5000000002, 5000000003]


def _schema(data_dir: str, name: str) -> pa.Schema:
    return pq.read_schema(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))


def _write(folder: str, data_dir: str, name: str, rows: list[dict]) -> None:
    schema = _schema(data_dir, name)
    full = [{f.name: r.get(f.name) for f in schema} for r in rows]
    pq.write_table(pa.Table.from_pylist(full, schema=schema), os.path.join(folder, f"{name}.parquet"))


def _folder(data_dir: str, measurement_feed: list[dict], spring_feed: list[dict]) -> str:
    # Made-up register rows for the test, small enough to reason about.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("target_columns", "dataset_defs", "basket_defs", "spring_kind"):
        pq.write_table(pq.read_table(os.path.join(data_dir, "sf0.01", f"{name}.parquet")),
                       os.path.join(folder, f"{name}.parquet"))
    _write(folder, data_dir, "spring", [
        {"t_id": t, "t_basket": 41, "code": c, "name": f"s{i}", "status": "active"}
        for i, (t, c) in enumerate(zip(SPRINGS, ["A", "B", None]))])
    _write(folder, data_dir, "capture", [])
    _write(folder, data_dir, "capture_feed", [])
    _write(folder, data_dir, "measurement", [
        {"t_id": t, "t_basket": 43, "spring_ref": SPRINGS[0], "measured_at": BASE_TIME + timedelta(hours=i),
         "flow_lpm": 1.0, "quality": "raw"} for i, t in enumerate(STORED_IDS)])
    _write(folder, data_dir, "measurement_feed", measurement_feed)
    _write(folder, data_dir, "spring_feed", spring_feed)
    return folder


# Ids right above the stored ones land inside the ranges the counter draws.
ids = st.one_of(st.none(), st.sampled_from(STORED_IDS), st.integers(5000000004, 5000000012))
readings = st.fixed_dictionaries({
    "batch_no": st.integers(0, 3),
    "spring_ref": st.one_of(st.sampled_from(SPRINGS), st.none(), st.just(2000000099)),
    "hour": st.integers(0, 5),
    "t_id": ids,
    "t_basket": st.sampled_from([43, 43, 43, None, 999]),
    "flow_lpm": st.one_of(st.none(), st.floats(0, 10, allow_nan=False)),
    "quality": st.sampled_from(["raw", "raw", "checked", None]),
})
springs = st.fixed_dictionaries({
    "batch_no": st.integers(0, 3),
    "code": st.sampled_from(["A", "B", "C", "D", None]),
    "t_id": st.one_of(st.none(), st.sampled_from(SPRINGS), st.integers(5000000004, 5000000008)),
    "t_basket": st.sampled_from([41, 41, 44, None, 999]),
    "name": st.sampled_from([None, "x", ""]),
})


def _measurement_rows(draw):
    return [{"batch_no": r["batch_no"], "received_at": BASE_TIME + timedelta(days=r["batch_no"]),
             "spring_ref": r["spring_ref"], "measured_at": BASE_TIME + timedelta(hours=r["hour"]),
             "t_id": r["t_id"], "t_basket": r["t_basket"], "flow_lpm": r["flow_lpm"], "quality": r["quality"]}
            for r in draw]


def _spring_rows(draw):
    return [{"batch_no": r["batch_no"], "extracted_at": BASE_TIME + timedelta(minutes=i),
             "code": r["code"], "t_id": r["t_id"], "t_basket": r["t_basket"], "name": r["name"]}
            for i, r in enumerate(draw)]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck), phases=PHASES)
@given(feed=st.lists(readings, min_size=1, max_size=14))
def test_random_measurement_loads_match_row_models(spark, data_dir, feed):
    folder = _folder(data_dir, _measurement_rows(feed), [])
    expected, verdicts = bruteforce.append_measurements(folder)
    assert_same(spark_bag(register.append_measurement_feed(spark, folder)),
                dict_bag(expected, bruteforce.MEASUREMENT_COLS))
    cols = ["rows", "accepted", "null_required", "unknown_basket", "unknown_spring", "key_stored",
            "key_repeated", "id_taken"]
    got = {r.batch_no: tuple(r[c] for c in cols)
           for r in register.measurement_feed_batch_verdicts(spark, folder).collect()}
    assert got == {b: tuple(v[c] for c in cols) for b, v in verdicts.items()}
    assert_same(spark_bag(register.upsert_measurement_corrections(spark, folder)),
                dict_bag(bruteforce.upsert_measurements(folder), bruteforce.MEASUREMENT_COLS))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck), phases=PHASES)
@given(feed=st.lists(springs, min_size=1, max_size=12))
def test_random_spring_upserts_match_row_models(spark, data_dir, feed):
    folder = _folder(data_dir, [], _spring_rows(feed))
    for keep, job in (((), register.upsert_spring_feed), (("t_id", "valid_from"), register.upsert_spring_feed_keep)):
        expected, _ = bruteforce.upsert_springs(folder, keep)
        assert_same(spark_bag(job(spark, folder)), dict_bag(expected, bruteforce.SPRING_COLS))
    _, verdicts = bruteforce.upsert_springs(folder)
    cols = ["rows", "matched", "inserted", "repeated_code", "bad_basket", "id_taken", "accepted"]
    got = {r.batch_no: tuple(r[c] for c in cols) for r in register.spring_feed_batch_verdicts(spark, folder).collect()}
    assert got == {b: tuple(v[c] for c in cols) for b, v in verdicts.items()}
