"""Hand-worked cases for conform, upsert, append, ids, registries and cascade."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.functions.expressions import ConversionError
from tableload.operators import cascade, checks, ids, merge, registry
from tableload.operators.conform import UnknownColumnError, conform
from tableload.plans.reset import with_uuid_check
from tableload.spec import Catalog, ForeignKey, TableSpec

ITEM = T.StructType([
    T.StructField("t_id", T.LongType()), T.StructField("t_basket", T.LongType()),
    T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)), T.StructField("note", T.StringType()),
    T.StructField("status", T.StringType())])
ITEM_SPEC = TableSpec("item", ITEM, required=("t_id", "t_basket"), unique_keys={"pk": ("t_id",), "code": ("code",)},
                      foreign_keys=(ForeignKey("t_basket", "t_ili2db_basket", "t_id"),),
                      defaults={"status": "'new'"})
FEED = "code string, t_id bigint, t_basket bigint, name string, amount decimal(12,2), note string"


def d(x):
    return None if x is None else Decimal(x)


@pytest.fixture
def item(spark):
    return spark.createDataFrame([
        (10, 3, "A", "alpha", d("1.00"), "first", "done"),
        (11, 3, "B", "beta", d("2.00"), None, "done"),
        (12, 4, None, "gamma", d("3.00"), "third", "done"),
    ], ITEM)


@pytest.fixture
def feed(spark):
    return spark.createDataFrame([
        ("A", 20, 3, None, d("9.00"), "changed"),
        ("B", 21, 3, "BETA", None, "changed"),
        ("C", 22, 4, "delta", None, "fresh"),
        (None, 23, 4, "epsilon", d("5.00"), None),
    ], FEED)


def rows(df, order="t_id"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_upsert_keep_matches_every_outcome(item, feed):
    out = merge.upsert(item, feed, ITEM_SPEC, on=["code"], keep=["t_id", "note"])
    assert rows(out) == [
        (10, 3, "A", "alpha", d("9.00"), "first", "done"),
        (11, 3, "B", "BETA", d("2.00"), None, "done"),
        (12, 4, None, "gamma", d("3.00"), "third", "done"),
        (22, 4, "C", "delta", None, "fresh", "new"),
        (23, 4, None, "epsilon", d("5.00"), None, "new"),
    ]


def test_upsert_without_keep_updates_ids_and_notes(item, feed):
    out = merge.upsert(item, feed, ITEM_SPEC, on="code")
    got = {r.code: (r.t_id, r.note) for r in out.collect() if r.code in ("A", "B")}
    assert got == {"A": (20, "changed"), "B": (21, "changed")}


def test_upsert_feed_without_ids_then_fill_from_counter(spark, item, feed):
    merged = merge.upsert(item, feed.drop("t_id"), ITEM_SPEC, on=["code"])
    filled, nxt = ids.assign_ids(merged, [F.col("code").asc_nulls_last(), "name"], start=13)
    got = {r.name: r.t_id for r in filled.collect()}
    assert got["alpha"] == 10 and got["BETA"] == 11
    assert sorted([got["delta"], got["epsilon"]]) == [13, 14] and nxt == 15


def test_repeated_key_is_an_error_even_when_new(spark, item):
    twice = spark.createDataFrame([("C", 30, 4, "x", None, None), ("C", 31, 4, "y", None, None)], FEED)
    with pytest.raises(merge.DuplicateKeyError):
        merge.upsert(item, twice, ITEM_SPEC, on=["code"])


def test_null_keys_never_match_and_are_all_inserted(spark, item):
    nulls = spark.createDataFrame([(None, 30, 4, "x", None, None), (None, 31, 4, "y", None, None)], FEED)
    out = merge.upsert(item, nulls, ITEM_SPEC, on=["code"])
    assert out.count() == 5


def test_empty_string_overwrites_and_null_basket_keeps(spark, item):
    f = spark.createDataFrame([("A", None, None, "", None, None)], FEED)
    r = merge.upsert(item, f, ITEM_SPEC, on=["code"]).filter("code = 'A'").first()
    assert r.name == "" and r.t_basket == 3 and r.t_id == 10


def test_invalid_key_or_keep_lists(item, feed):
    with pytest.raises(ValueError):
        merge.upsert(item, feed, ITEM_SPEC, on=[])
    with pytest.raises(ValueError):
        merge.upsert(item, feed, ITEM_SPEC, on=["code"], keep=[c.upper() for c in feed.columns])


def test_upsert_broadcast_path_equals_shuffle_path(item, feed):
    a = merge.upsert(item, feed, ITEM_SPEC, on=["code"], keep=["note"])
    b = merge.upsert(item, feed, ITEM_SPEC, on=["code"], keep=["note"], small_incoming=True)
    assert rows(a) == rows(b)


def test_append_and_replace(spark, item, feed):
    new = feed.filter("t_id in (22, 23)")
    assert merge.append_rows(item, new, ITEM_SPEC).count() == 5
    replaced = merge.replace_rows(feed, ITEM_SPEC)
    assert replaced.count() == 4 and {r.status for r in replaced.collect()} == {"new"}
    empty = merge.replace_rows(feed.limit(0), ITEM_SPEC)
    assert empty.count() == 0
    assert [(f.name, f.dataType) for f in empty.schema] == [(f.name, f.dataType) for f in ITEM]


def test_conform_orders_casts_and_rejects_unknown(spark):
    src = spark.createDataFrame([("x", 1, 9)], "NAME string, T_ID int, t_basket int")
    out = conform(src, ITEM_SPEC)
    assert out.columns == ITEM_SPEC.columns and out.first().status == "new"
    with pytest.raises(UnknownColumnError, match="colour"):
        conform(src.withColumn("colour", F.lit(1)), ITEM_SPEC)


def test_conform_rounds_instead_of_truncating(spark):
    spec = TableSpec("n", T.StructType.fromDDL("a int, b int, c decimal(10,2)"))
    src = spark.createDataFrame([(2.5, Decimal("2.5"), Decimal("1.005")), (3.5, Decimal("-2.5"), Decimal("-1.005"))],
                                "a double, b decimal(4,1), c decimal(12,3)")
    got = [tuple(r) for r in conform(src, spec).collect()]
    assert got == [(2, 3, Decimal("1.01")), (4, -3, Decimal("-1.01"))]


def test_conform_never_parses_text(spark):
    spec = TableSpec("n", T.StructType.fromDDL("a bigint"))
    with pytest.raises(ConversionError):
        conform(spark.createDataFrame([("12",)], "a string"), spec)


def test_conform_overflow_is_an_error(spark):
    spec = TableSpec("n", T.StructType.fromDDL("a int"))
    with pytest.raises(Exception, match="(?i)overflow|out of range|cannot be cast|CAST_OVERFLOW"):
        conform(spark.createDataFrame([(2**40,)], "a bigint"), spec).collect()


def test_default_is_not_applied_to_explicit_null(spark):
    src = spark.createDataFrame([(1, 3, None)], "t_id bigint, t_basket bigint, status string")
    assert conform(src, ITEM_SPEC).first().status is None


def test_assign_ids_is_gapless_and_partition_independent(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    a, nxt = ids.assign_ids(df, ["k"], start=100, only_missing=False, partitions=3)
    b, _ = ids.assign_ids(df.repartition(11), ["k"], start=100, only_missing=False, partitions=7)
    ra = {r.k: r.t_id for r in a.collect()}
    rb = {r.k: r.t_id for r in b.collect()}
    assert ra == rb and sorted(ra.values()) == list(range(100, 5100)) and nxt == 5100
    assert all(ra[k] == 100 + k for k in ra)


def test_assign_ids_range_errors(spark):
    df = spark.range(3).withColumnRenamed("id", "k")
    with pytest.raises(ids.IdRangeError):
        ids.assign_ids(df, ["k"], start=0, only_missing=False)
    with pytest.raises(ids.IdRangeError):
        ids.assign_ids(df, ["k"], start=ids.MAX_ID - 1, only_missing=False)


def test_id_high_water_never_rewinds_unless_asked(spark):
    df = spark.createDataFrame([(7,)], "t_id bigint")
    assert tuple(ids.id_high_water([df], current=13).first()) == (7, 13)
    assert tuple(ids.id_high_water([df], current=13, allow_rewind=True).first()) == (7, 8)
    empty = df.limit(0)
    assert tuple(ids.id_high_water([empty], current=13).first()) == (None, 13)


def test_registry_rows_keep_quotes_and_draw_valid_uuids(spark):
    ds = registry.dataset_rows({"a": {"t_id": 1, "datasetname": "north"}, "b": {"t_id": 2, "datasetname": "l'ouest"}},
                               spark)
    assert sorted(tuple(r) for r in ds.collect()) == [(1, "north"), (2, "l'ouest")]
    bs = registry.basket_rows({"x": {"t_id": 3, "dataset_t_id": 1, "topic": "Water.Springs"},
                               "y": {"t_id": 4, "dataset_t_id": 2, "topic": "Water.Wells"}}, spark)
    checked = with_uuid_check(bs).collect()
    assert all(r.uuid_valid and r.attachmentkey == "-" and r.domains is None for r in checked)


def _graph_catalog():
    def spec(name, fks=()):
        return TableSpec(name, T.StructType.fromDDL("t_id bigint, ref bigint, parent bigint"), foreign_keys=fks)
    return Catalog({
        "t_ili2db_dataset": spec("t_ili2db_dataset"),
        "t_ili2db_basket": spec("t_ili2db_basket", (ForeignKey("ref", "t_ili2db_dataset", "t_id"),)),
        "item": spec("item", (ForeignKey("ref", "t_ili2db_basket", "t_id"),)),
        "item_part": spec("item_part", (ForeignKey("ref", "item", "t_id"), ForeignKey("parent", "item_part", "t_id"))),
        "code_list": spec("code_list"),
        "a": spec("a", (ForeignKey("ref", "b", "t_id"),)),
        "b": spec("b", (ForeignKey("ref", "a", "t_id"),)),
    })


def test_cascade_follows_chains_and_self_references_and_skips_unrelated(spark):
    cat = _graph_catalog()
    assert cascade.closure(cat, ["t_ili2db_basket"]) == {"t_ili2db_basket", "item", "item_part"}
    assert cascade.dependents(cat, "t_ili2db_dataset") == {"t_ili2db_basket": 1, "item": 2, "item_part": 3}
    assert cascade.dependents(cat, "a") == {"b": 1, "a": 2}
    lv = cascade.levels(cat)
    assert lv["item_part"] == 3 and lv["code_list"] == 0 and lv["a"] is None and lv["b"] is None
    frames = {t: spark.createDataFrame([(1, None, None)], "t_id bigint, ref bigint, parent bigint") for t in cat.names()}
    out, cleared = cascade.clear_cascade(frames, cat, ["t_ili2db_dataset", "t_ili2db_basket"])
    assert set(cleared) == {"t_ili2db_dataset", "t_ili2db_basket", "item", "item_part"}
    assert out["item_part"].count() == 0 and out["code_list"].count() == 1
    assert out["item_part"].schema == frames["item_part"].schema
    same, none = cascade.clear_cascade(frames, cat, ["t_ili2db_basket"], enabled=False)
    assert none == [] and same["item"].count() == 1


def test_row_level_removal_follows_references_and_ends_on_cycles(spark):
    spec = TableSpec("s", T.StructType.fromDDL("t_id bigint, t_basket bigint, overflow_to bigint"),
                     foreign_keys=(ForeignKey("overflow_to", "s", "t_id"),))
    child = TableSpec("c", T.StructType.fromDDL("t_id bigint, t_basket bigint, s_ref bigint"),
                      foreign_keys=(ForeignKey("s_ref", "s", "t_id"),))
    cat = Catalog({"s": spec, "c": child})
    s = spark.createDataFrame([(1, 7, None), (2, 8, 1), (3, 8, 2), (4, 8, 5), (5, 8, 4), (6, 8, None)], spec.schema)
    c = spark.createDataFrame([(10, 8, 3), (11, 8, 6), (12, 7, None)], child.schema)
    keys = spark.createDataFrame([(7,)], "t_id bigint")
    out = cascade.remove_with_references(spark, cat, {"s": s, "c": c}, keys, "t_basket")
    assert sorted(tuple(r) for r in out.collect()) == [("c", 10), ("c", 12), ("s", 1), ("s", 2), ("s", 3)]


def test_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b")], "k bigint, v string")
    assert checks.null_violations(df, ["v"]).count() == 1
    assert [tuple(r) for r in checks.duplicate_keys(df, ["k"]).collect()] == [(1, 2)]
    parent = spark.createDataFrame([(1,)], "k bigint")
    assert checks.orphan_rows(df, parent, "k").count() == 1
    named = checks.null_violations(df, ["k", "v"], with_names="nulls").orderBy("k").collect()
    assert [r.nulls for r in named] == [["k"], ["v"]]


def test_payload_types_pass_through_and_nested_values_replace_whole(spark):
    schema = T.StructType.fromDDL("t_id bigint, flag boolean, day date, at timestamp_ntz, shape binary, "
                                  "tags array<string>, attrs map<string,string>, pos struct<x:double,y:double>")
    spec = TableSpec("payload", schema)
    row = (1, True, date(2024, 1, 2), datetime(2024, 1, 2, 3, 4, 5, 6), b"\x01\x02", ["a", "b"], {"k": "v"},
           (1.0, 2.0))
    target = spark.createDataFrame([row], schema)
    assert [tuple(r) for r in conform(target, spec).collect()] == [tuple(r) for r in target.collect()]
    feed = spark.createDataFrame([(1, ["c"], (5.0, None))], "t_id bigint, tags array<string>, pos struct<x:double,y:double>")
    out = merge.upsert(target, feed, spec, on="t_id").first()
    assert out.tags == ["c"] and out.pos.x == 5.0 and out.pos.y is None and out.attrs == {"k": "v"}


def test_out_of_range_is_an_error_even_without_ansi(spark):
    spec = TableSpec("n", T.StructType.fromDDL("a int, b decimal(4,2)"))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="out of range"):
            conform(spark.createDataFrame([(2**40, Decimal("1.00"))], "a bigint, b decimal(6,2)"), spec).collect()
        with pytest.raises(Exception, match="out of range"):
            conform(spark.createDataFrame([(1, Decimal("100.00"))], "a bigint, b decimal(6,2)"), spec).collect()
        with pytest.raises(Exception, match="out of range"):
            conform(spark.createDataFrame([(float("nan"), Decimal("1.00"))], "a double, b decimal(6,2)"), spec).collect()
        ok = conform(spark.createDataFrame([(2.5, Decimal("99.994"))], "a double, b decimal(7,3)"), spec).first()
        assert (ok.a, ok.b) == (2, Decimal("99.99"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
