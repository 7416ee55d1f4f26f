"""Checked loads on a small hand-built schema, and the catalog validation
against counts computed independently in DuckDB."""

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import types as T

from tableload.jobs import register
from tableload.operators import registry
from tableload.plans import loads
from tableload.plans.reset import RefusedLoad
from tableload.plans.target import TargetSchema
from tableload.sources.scratch import new_work_dir
from tableload.spec import Catalog, ForeignKey, TableSpec


def _catalog(with_part: bool = False) -> Catalog:
    item = T.StructType([
        T.StructField("t_id", T.LongType()), T.StructField("t_basket", T.LongType()),
        T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)), T.StructField("note", T.StringType()),
        T.StructField("status", T.StringType())])
    specs = {
        registry.DATASET_TABLE: TableSpec(registry.DATASET_TABLE, T.StructType([
            T.StructField("t_id", T.LongType()), T.StructField("datasetname", T.StringType())]),
            required=("t_id",), unique_keys={"pk": ("t_id",)}),
        registry.BASKET_TABLE: TableSpec(registry.BASKET_TABLE, T.StructType([
            T.StructField("t_id", T.LongType()), T.StructField("dataset", T.LongType()),
            T.StructField("topic", T.StringType()), T.StructField("t_ili_tid", T.StringType()),
            T.StructField("attachmentkey", T.StringType()), T.StructField("domains", T.StringType())]),
            required=("t_id", "topic", "attachmentkey"), unique_keys={"pk": ("t_id",)},
            foreign_keys=(ForeignKey("dataset", registry.DATASET_TABLE, "t_id"),)),
        "item": TableSpec("item", item, required=("t_id", "t_basket"),
                          unique_keys={"pk": ("t_id",), "code": ("code",)},
                          foreign_keys=(ForeignKey("t_basket", registry.BASKET_TABLE, "t_id"),),
                          defaults={"status": "'new'"}),
    }
    if with_part:
        specs["item_part"] = TableSpec("item_part", T.StructType([
            T.StructField("t_id", T.LongType()), T.StructField("item", T.LongType())]),
            foreign_keys=(ForeignKey("item", "item", "t_id"),))
    return Catalog(specs)


FEED = "code string, t_id bigint, t_basket bigint, name string, amount decimal(12,2), note string"


@pytest.fixture
def schema(spark):
    cat = _catalog()
    sch = TargetSchema.create(spark, new_work_dir(spark, "items"), cat, {},
                              spark.createDataFrame([("n", 1, "north"), ("o", 2, "l'ouest")],
                                                    "label string, t_id bigint, datasetname string"),
                              spark.createDataFrame([("s", 3, 1, "Water.Springs"), ("w", 4, 2, "Water.Wells")],
                                                    "label string, t_id bigint, dataset_t_id bigint, topic string"))
    target = spark.createDataFrame([
        (10, 3, "A", "alpha", Decimal("1.00"), "first", "done"),
        (11, 3, "B", "beta", Decimal("2.00"), None, "done"),
        (12, 4, None, "gamma", Decimal("3.00"), "third", "done")], cat["item"].schema)
    loads.append_checked(sch, target, "item")
    return sch


@pytest.fixture
def feed(spark):
    return spark.createDataFrame([
        ("A", 20, 3, None, Decimal("9.00"), "changed"),
        ("B", 21, 3, "BETA", None, "changed"),
        ("C", 22, 4, "delta", None, "fresh"),
        (None, 23, 4, "epsilon", Decimal("5.00"), None)], FEED)


def test_append_with_repeated_unique_key_is_refused(schema, feed):
    version = schema.state().version
    with pytest.raises(RefusedLoad, match="unique"):
        loads.append_checked(schema, feed, "item")
    assert schema.state().version == version and schema.read("item").count() == 3


def test_append_new_rows_then_counter(schema, feed):
    assert loads.append_checked(schema, feed.filter("t_id in (22, 23)"), "item") == 24
    assert schema.read("item").count() == 5


def test_append_with_unknown_basket_is_refused(spark, schema):
    bad = spark.createDataFrame([("Z", 30, 99, "z", None, None)], FEED)
    with pytest.raises(RefusedLoad, match="reference t_basket"):
        loads.append_checked(schema, bad, "item")


def test_low_id_never_rewinds_the_counter(spark, schema):
    counter = schema.counter()
    low = spark.createDataFrame([("L", 7, 3, "low", None, None)], FEED)
    assert loads.append_checked(schema, low, "item") == counter


def test_replace_with_feed_and_with_nothing(spark, schema, feed):
    assert loads.replace_table(schema, feed, "item", ["code"]) == 24
    rows = schema.read("item").collect()
    assert len(rows) == 4 and {r.status for r in rows} == {"new"}
    counter = schema.counter()
    assert loads.replace_table(schema, feed.limit(0), "item", ["code"]) == counter
    assert schema.read("item").count() == 0


def test_replace_is_refused_once_a_table_references_it(spark, feed):
    cat = _catalog(with_part=True)
    sch = TargetSchema.create(spark, new_work_dir(spark, "items2"), cat, {})
    with pytest.raises(RefusedLoad, match="item_part.item"):
        loads.replace_table(sch, feed, "item", ["code"])


def test_validation_counts_match_independent_queries(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_dir, folder)
        if not os.path.isdir(base):
            continue
        con = duckdb.connect()
        for t in ("target_columns", "dataset_defs", "basket_defs", "spring_kind", "spring", "capture", "measurement"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
        con.execute("CREATE VIEW t_ili2db_dataset AS SELECT t_id, datasetname FROM dataset_defs")
        con.execute("CREATE VIEW t_ili2db_basket AS SELECT t_id, dataset_t_id AS dataset, topic, "
                    "'-' AS attachmentkey FROM basket_defs")
        cat = con.execute("SELECT DISTINCT table_name, column_name, required, unique_group, ref_table, ref_column "
                          "FROM target_columns").fetchall()
        expected = {}
        for table, column, required, group, ref_table, ref_column in cat:
            if required:
                expected[(table, "required", column)] = con.execute(
                    f"SELECT count(*) FROM {table} WHERE {column} IS NULL").fetchone()[0]
            if ref_table:
                expected[(table, "reference", column)] = con.execute(
                    f"SELECT count(*) FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN "
                    f"(SELECT {ref_column} FROM {ref_table} WHERE {ref_column} IS NOT NULL)").fetchone()[0]
        groups = {}
        for table, column, _, group, _, _ in cat:
            if group:
                groups.setdefault((table, group), []).append(column)
        for (table, group), cols in groups.items():
            cl = ", ".join(cols)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            expected[(table, "unique", group)] = con.execute(
                f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {nn} "
                f"GROUP BY {cl} HAVING count(*) > 1)").fetchone()[0]
        got = {(r.table_name, r.rule, r.constraint_name): r.violations
               for r in register.validate_target_schema(spark, base).collect()}
        assert got == expected, folder
