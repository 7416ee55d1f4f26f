"""Id ranges, chains of references, text limits and new ids against plain models."""

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.functions.expressions import assign_cast
from tableload.jobs import register, upkeep
from tableload.operators.chains import chain_ends
from tableload.operators.id_space import free_ranges
from tableload.operators.ids import MAX_ID
from tableload.plans.reset import RefusedLoad

from . import bruteforce


def plain_ranges(ids):
    out, before = [], 0
    for i in [*sorted({i for i in ids if i is not None and i > 0}), MAX_ID + 1]:
        if i - before > 1:
            out.append((before + 1, i - 1, i - before - 1))
        before = i
    return out


@pytest.mark.parametrize("ids", [
    [], [1], [None, 0, -4, 2, 2], [MAX_ID], [MAX_ID - 1, 3], list(range(1, 32769)), [32768, 32769, 65537],
    [*range(32000, 34000), 10**6, 10**9, 10**9 + 2, 10**15, 5 * 10**18], random.Random(1).sample(range(1, 200_000), 3000)], ids=range(9))
def test_free_ranges_match_a_sorted_walk(spark, ids):
    rows = [(i,) for i in ids]
    got = free_ranges([spark.createDataFrame(rows[::2], "t_id long"), spark.createDataFrame(rows[1::2], "t_id long")])
    assert sorted(map(tuple, got.collect())) == plain_ranges(ids)


def plain_end(links, start):
    way, at = [start], links[start]
    while at is not None and at in links and at not in way:
        way.append(at)
        at = links[at]
    if at is None or at not in links:
        return ("last" if at is None else "missing", way[-1], len(way) - 1)
    return "cycle", min(way[way.index(at):]), len(way) - 1


def test_chains_match_a_plain_walk(spark):
    pick = random.Random(3)
    links = {i: pick.choice([None, 999_999, *range(1, 400)]) if i < 400 else i + 1 if i < 700 else None for i in range(1, 701)}
    links |= {800 + i: 800 + (i + 1) % 37 for i in range(37)} | {900 + i: 901 + i for i in range(60)} | {960: 805, 970: 970}
    frame = spark.createDataFrame(list(links.items()), "t_id long, overflow_to long")
    got = {r.id: (r.ending, r.last, r.passed) for r in chain_ends(frame, "t_id", "overflow_to").collect()}
    assert got == {i: plain_end(links, i) for i in links}


def test_texts_that_are_too_long_are_all_named(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = bruteforce.rows(base, "spring")
    for limits in (upkeep.SPRING_TEXT_LIMITS, {"name": 4, "code": 3}, {"remarks": 10**6}):
        expected = {(r["t_id"], c, n, len(r[c])) for r in rows for c, n in limits.items() if r[c] is not None and len(r[c].rstrip(" ")) > n}
        schema, refused = upkeep.load_springs_with_limits(spark, base, limits)
        assert set(map(tuple, refused.collect())) == expected
        assert schema.read("spring").count() == (0 if expected else len(rows))


def test_blanks_beyond_a_limit_are_cut(spark):
    texts = spark.createDataFrame([("ab  ",), ("abc",), ("é́ ",), ("",), (None,)], "t string")
    cast = assign_cast(F.col("t"), T.StringType(), T.VarcharType(3), "t")
    assert [r[0] for r in texts.select(cast.alias("t")).collect()] == ["ab ", "abc", "é́ ", "", None]
    with pytest.raises(Exception, match="text longer"):
        spark.createDataFrame([("abcd",)], "t string").select(cast.alias("t")).collect()


def test_models_that_break_a_rule_clear_nothing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    schema = register.open_schema(spark, base, "refused_models")
    version, springs = schema.state().version, register.read_table(spark, base, "spring")
    models = {"spring": springs, "capture": register.read_table(spark, base, "capture").withColumn("spring_ref", F.lit(-1).cast("long"))}
    with pytest.raises(RefusedLoad, match="capture: reference spring_ref"):
        upkeep.reload_with_new_ids(schema, models, *(register.read_table(spark, base, t) for t in ("dataset_defs", "basket_defs")))
    assert schema.state().version == version and schema.read("spring").count() == springs.count()


def test_new_ids_are_consecutive_and_references_follow(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    models = {t: sorted(bruteforce.rows(base, t), key=lambda r: r["t_id"]) for t in register.DATA_TABLES}
    for start in (1, 10**12):
        got = {(r.table_name, r.old_t_id): (r.t_id, r.spring_ref) for r in upkeep.reload_schema_with_new_ids(spark, base, start).collect()}
        new, at = {}, max(start, 161)
        for t, rows in models.items():
            for r in rows:
                new[t, r["t_id"]] = at
                at += 1
        expected = {(t, r["t_id"]): (new[t, r["t_id"]], new.get(("spring", r["overflow_to" if t == "spring" else "spring_ref"])))
                    for t, rows in models.items() for r in rows}
        assert got == expected
    with pytest.raises(ValueError):
        upkeep.reload_schema_with_new_ids(spark, base, 0)
