"""Register jobs against independent statements of their results: the reference
SQL run in DuckDB, and row-by-row models of the batch-wise loads."""

import os

import pytest

from tableload.jobs import register
from tableload.jobs import register_sql as sql

from . import bruteforce
from .frames import assert_same, dict_bag, duckdb_bag, spark_bag

ORACLES = {
    "conform_spring_feed": sql.SPRING_FEED_CONFORMED_SQL,
    "conform_capture_snapshot": sql.CAPTURE_SNAPSHOT_CONFORMED_SQL,
    "conform_measurement_feed": sql.MEASUREMENT_FEED_CONFORMED_SQL,
    "duplicate_keys_spring_feed": sql.SPRING_CODES_REPEATED_IN_BATCH_SQL,
    "duplicate_keys_measurement_feed": sql.READING_KEYS_REPEATED_IN_BATCH_SQL,
    "orphan_springs_measurement_feed": sql.READINGS_OF_UNKNOWN_SPRINGS_SQL,
    "null_violations_measurement_feed": sql.READINGS_MISSING_REQUIRED_SQL,
    "orphan_baskets": sql.UNKNOWN_BASKETS_SQL,
    "unknown_kind_codes": sql.KINDS_OUTSIDE_CODE_LIST_SQL,
    "t_ili_tid_audit": sql.TRANSFER_ID_PROBLEMS_SQL,
    "t_id_collisions_across_tables": sql.IDS_SHARED_BY_TABLES_SQL,
    "basket_row_counts": sql.ROWS_PER_BASKET_SQL,
    "dataset_load_summary": sql.ROWS_PER_DATASET_SQL,
    "foreign_key_closure": sql.REGISTRY_DEPENDENTS_SQL,
    "replace_spring_refused": sql.REFERENCES_TO_SPRING_SQL,
    "sync_id_counter": sql.SCHEMA_ID_HIGH_WATER_SQL,
    "id_high_water_rewind": sql.SNAPSHOT_ID_SYNC_REWOUND_SQL,
    "seed_dataset_registry": sql.DATASET_REGISTRY_SEED_SQL,
    "assign_ids_measurement_feed": sql.READING_IDS_FILLED_SQL,
    "capture_snapshot_diff": sql.CAPTURE_CHANGES_SQL,
    "payload_passthrough_spring": sql.NO_CHANGED_VALUES_SQL,
    "upsert_spring_feed_single_statement": sql.SPRING_CODES_REPEATED_IN_FEED_SQL,
    "upsert_capture_snapshot": sql.CAPTURE_AFTER_SNAPSHOT_MERGE_SQL,
    "replace_capture_from_snapshot": sql.CAPTURE_AFTER_SNAPSHOT_REPLACE_SQL,
    "reset_target_schema": sql.SCHEMA_AFTER_RESET_SQL,
    "start_hook_gated_reset": sql.NO_RESET_SQL,
    "clear_cascade_from_registries": sql.REGISTRY_CASCADE_CLEAR_SQL,
    "clear_dataset_rows": sql.DATASET_ROWS_REMOVED_SQL,
    "spring_feed_code_variants": sql.SPRING_CODE_CASE_VARIANTS_SQL,
    "late_measurements_per_batch": sql.LATE_READINGS_PER_BATCH_SQL,
}


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, base, name):
    assert_same(spark_bag(getattr(register, name)(spark, base)), duckdb_bag(base, ORACLES[name]))


def test_append_measurement_feed_matches_row_model(spark, base):
    expected, verdicts = bruteforce.append_measurements(base)
    assert_same(spark_bag(register.append_measurement_feed(spark, base)),
                dict_bag(expected, bruteforce.MEASUREMENT_COLS))


def test_measurement_verdicts_match_row_model(spark, base):
    _, verdicts = bruteforce.append_measurements(base)
    cols = ["rows", "accepted", "null_required", "unknown_basket", "unknown_spring", "key_stored",
            "key_repeated", "id_taken"]
    got = {r.batch_no: tuple(r[c] for c in cols) for r in register.measurement_feed_batch_verdicts(spark, base).collect()}
    assert got == {b: tuple(v[c] for c in cols) for b, v in verdicts.items()}


@pytest.mark.parametrize("keep", [(), ("t_id", "valid_from")])
def test_spring_upsert_matches_row_model(spark, base, keep):
    expected, _ = bruteforce.upsert_springs(base, keep)
    job = register.upsert_spring_feed_keep if keep else register.upsert_spring_feed
    assert_same(spark_bag(job(spark, base)), dict_bag(expected, bruteforce.SPRING_COLS))


def test_spring_verdicts_match_row_model(spark, base):
    _, verdicts = bruteforce.upsert_springs(base)
    cols = ["rows", "matched", "inserted", "repeated_code", "bad_basket", "id_taken", "accepted"]
    got = {r.batch_no: tuple(r[c] for c in cols) for r in register.spring_feed_batch_verdicts(spark, base).collect()}
    assert got == {b: tuple(v[c] for c in cols) for b, v in verdicts.items()}


def test_measurement_corrections_match_row_model(spark, base):
    expected = bruteforce.upsert_measurements(base)
    assert_same(spark_bag(register.upsert_measurement_corrections(spark, base)),
                dict_bag(expected, bruteforce.MEASUREMENT_COLS))


def test_resumed_and_streamed_loads_equal_one_run(spark, sf001):
    once = spark_bag(register.append_measurement_feed(spark, sf001))
    assert_same(spark_bag(register.resume_measurement_load_after_stop(spark, sf001)), once)
    assert_same(spark_bag(register.stream_append_measurements(spark, sf001)), once)
    springs = spark_bag(register.upsert_spring_feed(spark, sf001))
    assert_same(spark_bag(register.resume_spring_upsert_after_stop(spark, sf001)), springs)
    assert_same(spark_bag(register.stream_upsert_spring_feed(spark, sf001)), springs)


def test_keep_upsert_obeys_its_law(spark, sf001):
    assert register.null_never_erases_audit(spark, sf001).count() == 0


def test_stream_counter_equals_batch_sync(spark, sf001):
    row = register.stream_id_high_water(spark, sf001).first()
    feed_max = max(r["t_id"] for r in bruteforce.rows(sf001, "measurement_feed") if r["t_id"] is not None)
    assert row.max_id == max(feed_max, bruteforce.start_counter(sf001) - 1)
    assert row.next_id == row.max_id + 1


def test_load_order_and_validation(spark, sf001):
    levels = {r.table_name: r.level for r in register.load_order(spark, sf001).collect()}
    assert levels == {"t_ili2db_dataset": 0, "spring_kind": 0, "t_ili2db_basket": 1, "spring": 2,
                      "capture": 3, "measurement": 3}
    rules = register.validate_target_schema(spark, sf001).collect()
    by = {(r.table_name, r.rule, r.constraint_name): r.violations for r in rules}
    assert by[("t_ili2db_basket", "reference", "dataset")] == 0
    assert by[("t_ili2db_dataset", "required", "t_id")] == 0
    assert by[("spring", "unique", "code")] == 0
    assert len(by) == len(rules)


def test_feed_columns_against_their_targets(spark, sf001):
    got = {(r.feed_table, r.column_name): r for r in register.feed_schema_check(spark, sf001).collect()}
    assert got["spring_feed", "batch_no"].status == "metadata"
    cast = got["spring_feed", "yield_lpm"]
    assert (cast.feed_type, cast.target_type, cast.status) == ("decimal(12,3)", "decimal(10,2)", "cast")
    assert got["capture_feed", "built_year"].status == "cast" and got["capture_feed", "kind"].status == "same"
    assert got["spring_feed", "t_ili_tid"].status == "absent"
    assert "unknown" not in {r.status for r in got.values()}


def test_reload_restores_the_models(spark, sf001):
    out = {r.table_name: (r.rows, r.next_id) for r in register.reload_schema_from_models(spark, sf001).collect()}
    assert out["spring"][0] == len(bruteforce.rows(sf001, "spring"))
    assert out["measurement"][0] == len(bruteforce.rows(sf001, "measurement"))
    assert len({v[1] for v in out.values()}) == 1
    assert out["spring"][1] == bruteforce.start_counter(sf001)


def test_profiles_are_exact_where_promised_and_close_elsewhere(spark, sf001):
    import duckdb
    con = duckdb.connect()
    prof = register.approx_feed_column_profile(spark, sf001).collect()
    for r in prof:
        path = f"{sf001}/{r.feed_table}.parquet"
        rows_, nulls, distinct = con.execute(
            f'SELECT count(*), count(*) - count("{r.column_name}"), count(DISTINCT "{r.column_name}") '
            f"FROM read_parquet('{path}')").fetchone()
        assert (r.rows, r.nulls) == (rows_, nulls)
        assert abs(r.distinct - distinct) <= 0.05 * max(distinct, 1)
    keys = {r.feed_table: r for r in register.approx_feed_key_cardinality(spark, sf001).collect()}
    exact = con.execute(f"SELECT count(DISTINCT (spring_ref, measured_at)) FROM read_parquet('{sf001}/measurement_feed.parquet') "
                        "WHERE spring_ref IS NOT NULL AND measured_at IS NOT NULL").fetchone()[0]
    assert abs(keys["measurement_feed"].keys - exact) <= 0.05 * exact


def test_seeded_baskets_have_fresh_valid_uuids(spark, sf001):
    from tableload.plans.reset import with_uuid_check
    a = register.seed_basket_registry(spark, sf001)
    assert all(r.uuid_valid for r in with_uuid_check(a).collect())
    first = {r.t_id: r.t_ili_tid for r in a.collect()}
    second = {r.t_id: r.t_ili_tid for r in register.seed_basket_registry(spark, sf001).collect()}
    assert set(first) == set(second) and all(first[k] != second[k] for k in first)


def test_gated_reset_runs_only_when_switched_on(spark, sf001):
    assert register.start_hook_gated_reset(spark, sf001).count() == 0
    on = {r.table_name: r.rows for r in register.start_hook_gated_reset(spark, sf001, enabled=True).collect()}
    assert on["spring"] == 0 and on["spring_kind"] == 5


def test_every_stop_of_the_spring_upsert_fires(spark, sf001, monkeypatch):
    from tableload.plans import loads
    fired = []

    class Counted(loads.JobStopped):
        def __init__(self, *args):
            super().__init__(*args)
            fired.append(args)

    monkeypatch.setattr(loads, "JobStopped", Counted)
    out = register.resume_spring_upsert_after_stop(spark, sf001)
    assert len(fired) == 3
    assert_same(spark_bag(out), dict_bag(bruteforce.upsert_springs(sf001)[0], bruteforce.SPRING_COLS))


def test_streamed_corrections_match_row_model(spark, sf001):
    assert_same(spark_bag(register.stream_upsert_measurement_corrections(spark, sf001)),
                dict_bag(bruteforce.upsert_measurements(sf001), bruteforce.MEASUREMENT_COLS))


def test_concurrent_loads_both_commit(spark, sf001):
    out = register.concurrent_feed_loads(spark, sf001).collect()
    assert all(r.outcome == "committed" for r in out)
    two = {r.table_name: r.rows for r in out if r.scenario == "two loads"}
    assert two["measurement"] == len(bruteforce.append_measurements(sf001)[0])
    assert two["spring"] == len(bruteforce.rows(sf001, "spring"))


def test_batch_at_a_time_fallback_matches_row_model(spark, sf001, monkeypatch):
    from tableload.plans import batch_upsert
    monkeypatch.setattr(batch_upsert, "independent", lambda *a, **k: False)
    monkeypatch.setattr(batch_upsert, "chained", lambda *a, **k: None)
    expected, verdicts = bruteforce.upsert_springs(sf001)
    assert_same(spark_bag(register.upsert_spring_feed(spark, sf001)), dict_bag(expected, bruteforce.SPRING_COLS))
    assert_same(spark_bag(register.upsert_measurement_corrections(spark, sf001)),
                dict_bag(bruteforce.upsert_measurements(sf001), bruteforce.MEASUREMENT_COLS))
