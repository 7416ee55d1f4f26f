"""Following references from row to row within one table, in few rounds.

Every row first knows its next one. In each round it takes over what the row it has
reached knows, so the distance covered doubles: a way over n rows takes about log n
rounds. Rows that never reach an end lead into cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.sources.scratch import ensure_checkpoint_dir


def _ended(rows: DataFrame, ending: str) -> DataFrame:
    return rows.select("id", F.lit(ending).alias("ending"), F.col("id").alias("last"), F.lit(0).cast("long").alias("passed"))


def _walk(steps: DataFrame, done: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose way ends, rows that go round for ever) after following ``steps`` (id, at) to rows in ``done``.

    A row of the second kind has ``at``, which lies in a cycle, and ``least``, the smallest id on its way.
    """
    walking = steps.select("id", "at", F.col("at").alias("least"), F.lit(1).cast("long").alias("steps")).checkpoint()
    state = None
    while True:
        # The rows reached, and the smallest ids met: once neither changes nor anything ends, only cycles are left.
        found = walking.agg(F.count(F.lit(1)), F.countDistinct("at"), F.sum(F.col("least").cast("decimal(38,0)"))).first()
        if not found[0] or found == state:
            return done, walking
        state = found
        ends = done.withColumnRenamed("id", "at")
        arrived = walking.join(ends, "at").select("id", "ending", "last", (F.col("passed") + F.col("steps")).alias("passed"))
        on = walking.select(F.col("id").alias("at"), F.col("at").alias("to"), F.col("least").alias("later"), F.col("steps").alias("more"))
        done = done.unionByName(arrived).checkpoint()
        walking = walking.join(on, "at").select("id", F.col("to").alias("at"), F.least("least", "later").alias("least"),
                                                (F.col("steps") + F.col("more")).alias("steps")).checkpoint()


def chain_ends(rows: DataFrame, id_col: str, next_col: str) -> DataFrame:
    """Where the way from each row along ``next_col`` ends: ``id``, ``ending``, ``last`` and ``passed``.

    ``ending`` is 'last' at a row without a next one, 'missing' where the next row does
    not exist, and 'cycle' where the way meets a row again. ``last`` is the last row on
    the way, for a cycle the smallest id in it. ``passed`` counts the different rows on
    the way, without the start. Ids must be unique and not NULL.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    links = rows.select(F.col(id_col).alias("id"), F.col(next_col).alias("at"))
    onward = links.filter("at is not null").join(links.select(F.col("id").alias("known")), F.col("at") == F.col("known"), "left").checkpoint()
    done = _ended(links.filter("at is null"), "last").unionByName(_ended(onward.filter("known is null"), "missing"))
    steps = onward.filter("known is not null").select("id", "at")
    done, endless = _walk(steps, done.checkpoint())
    if not endless.limit(1).count():
        return done
    within = endless.join(endless.select(F.col("at").alias("id")).distinct(), "id").select("id", F.col("least").alias("last")).checkpoint()
    sizes = within.groupBy("last").agg((F.count(F.lit(1)) - 1).alias("passed"))
    cycles = within.join(sizes, "last").select("id", F.lit("cycle").alias("ending"), "last", "passed").checkpoint()
    leading = steps.join(endless.select("id"), "id", "left_semi").join(within.select("id"), "id", "left_anti")
    return done.unionByName(_walk(leading, cycles)[0])
