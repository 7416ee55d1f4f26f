"""Free surrogate ids, found without sorting the ids in use.

Ids are gathered in bitmaps of 32,768, one per bucket of neighbouring ids. Gaps inside
a bucket come from its bitmap alone; between buckets only the first and last id of each
count. Buckets in turn are looked at in groups, so no task sees all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableload.operators.ids import MAX_ID

#: Buckets whose neighbours are looked up together.
GROUP = 4096


def _after_previous(df: DataFrame, group: str, order: str, last: str, name: str) -> DataFrame:
    """``df`` with the largest ``last`` of earlier rows of its group; NULL for the first."""
    earlier = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.max(last).over(earlier))


def free_ranges(frames: Sequence[DataFrame], id_col: str = "t_id") -> DataFrame:
    """The longest runs of ids from 1 to the largest 64-bit one that no frame holds: ``first_id``, ``last_id``, ``ids``.

    NULLs and ids below 1 are ignored; repeated ids count once.
    """
    used = None
    for frame in frames:
        own = frame.select(F.col(id_col).cast("long").alias("id")).filter("id >= 1")
        used = own if used is None else used.unionByName(own)
    # bitmap_bit_position is the id's place in its bucket of 32,768, which begins at 32768 * (bucket - 1) + 1.
    maps = used.groupBy(F.expr("bitmap_bucket_number(id)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(id))").alias("bits"), F.min("id").alias("low"), F.max("id").alias("high"))
    maps = maps.withColumn("group", F.floor(F.col("bucket") / GROUP))
    # Ends of gaps inside a bucket: bytes without any gap or id are skipped as a whole.
    octets = F.expr("transform(sequence(1, length(bits)), i -> cast(conv(hex(substring(bits, i, 1)), 16, 10) as int))")
    places = F.expr("flatten(transform(octets, (o, i) -> case when o = 0 then cast(array() as array<int>) else filter(sequence(8 * i, 8 * i + 7), p -> (shiftright(o, p - 8 * i) & 1) = 1) end))")
    inside = maps.withColumn("octets", octets).withColumn("places", places)
    steps = F.expr("filter(transform(places, (p, k) -> struct(if(k = 0, p, places[k - 1]) as a, p as b)), s -> s.b - s.a > 1)")
    start = (F.col("bucket") - 1) * 32768 + 1
    gaps = inside.select(start.alias("start"), F.explode(steps).alias("s")).select((F.col("start") + F.col("s.a") + 1).alias("first_id"), (F.col("start") + F.col("s.b") - 1).alias("last_id"))
    # Gaps between buckets, first within groups of buckets and then between the groups.
    ends = _after_previous(maps.select("group", "bucket", "low", "high"), "group", "bucket", "high", "before")
    groups = maps.groupBy("group").agg(F.min("low").alias("low"), F.max("high").alias("high")).withColumn("above", F.floor(F.col("group") / GROUP))
    tops = groups.groupBy("above").agg(F.min("low").alias("low"), F.max("high").alias("high")).withColumn("all", F.lit(0))
    tops = _after_previous(tops, "all", "above", "high", "before")
    groups = _after_previous(groups, "above", "group", "high", "before")
    between = ends.filter("before is not null").select("before", "low").unionByName(groups.filter("before is not null").select("before", "low"))
    between = between.unionByName(tops.select(F.coalesce("before", F.lit(0).cast("long")).alias("before"), "low"))
    between = between.filter("low - before > 1").select((F.col("before") + 1).alias("first_id"), (F.col("low") - 1).alias("last_id"))
    last = used.agg(F.coalesce(F.max("id"), F.lit(0).cast("long")).alias("top")).filter(F.col("top") < MAX_ID)
    rest = last.select((F.col("top") + 1).alias("first_id"), F.lit(MAX_ID).alias("last_id"))
    return gaps.unionByName(between).unionByName(rest).withColumn("ids", F.col("last_id") - F.col("first_id") + 1)
