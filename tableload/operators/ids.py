"""Surrogate ids from one counter per schema, without a sequence object.

The counter is a plain integer passed in and returned: ``assign_ids`` draws
consecutive ids from it and ``id_high_water`` syncs it with the ids in use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.sources.scratch import ensure_checkpoint_dir

MAX_ID = 2**63 - 1
_LOW_33_BITS = (1 << 33) - 1


class IdRangeError(ValueError):
    """A start below 1, or ids that would pass 2**63 - 1."""


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def dense_index(df: DataFrame, order_by: Sequence[str | Column], index_col: str = "_k",
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number the rows 0, 1, 2, ... in ``order_by`` order without a single partition.

    Rows are range-partitioned and sorted within partitions, tagged with their
    partition and position, and checkpointed so the sampled range bounds cannot
    change between passes. One count per partition reaches the driver; the
    running offsets go back as a broadcast table of that many rows. Returns the
    numbered frame and the row count.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = _order_columns(order_by)
    # Without an explicit count adaptive execution may merge neighbouring range
    # partitions; merged partitions stay in key order, so the offsets still hold.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_33_BITS)))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    if not offsets:
        return tagged.drop("_part", "_pos").withColumn(index_col, F.lit(None).cast("long")), 0
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    numbered = (
        tagged.join(F.broadcast(offset_df), "_part")
        .withColumn(index_col, F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )
    return numbered, running


def check_range(start: int, count: int) -> None:
    if start < 1:
        raise IdRangeError(f"ids start at 1 or above, not {start}")
    if count and start + count - 1 > MAX_ID:
        raise IdRangeError(f"{count} ids from {start} would pass {MAX_ID}")


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], start: int = 1,
               id_col: str = "t_id", only_missing: bool = True,
               partitions: int | None = None) -> tuple[DataFrame, int]:
    """Give rows consecutive 64-bit ids from ``start`` in ``order_by`` order.

    With ``only_missing`` rows that already have an id keep it and only rows with
    a NULL id are numbered. ``order_by`` should be unique over the numbered rows;
    tied rows take their ids in either order. The ids do not depend on how the
    input is partitioned. Returns the frame (original column order) and the next
    free id, ``start + numbered rows``.
    """
    if start < 1:
        raise IdRangeError(f"ids start at 1 or above, not {start}")
    columns = df.columns
    if only_missing and id_col in columns:
        have = df.filter(F.col(id_col).isNotNull())
        need = df.filter(F.col(id_col).isNull())
    else:
        have, need = None, df
    numbered, count = dense_index(need, order_by, "_k", partitions)
    check_range(start, count)
    filled = numbered.withColumn(id_col, (F.lit(start) + F.col("_k")).cast("long")).drop("_k")
    if id_col not in columns:
        columns = columns + [id_col]
    filled = filled.select(*columns)
    out = filled if have is None else have.select(*columns).unionByName(filled)
    return out, start + count


def id_high_water(frames: Sequence[DataFrame], current: int = 1, allow_rewind: bool = False,
                  id_col: str = "t_id") -> DataFrame:
    """One row ``(max_id, next_id)`` over the id columns of ``frames``.

    ``next_id`` is ``greatest(current, max_id + 1)``: the counter never moves
    backwards, and with no ids at all it stays ``current``. ``allow_rewind``
    sets it to ``max_id + 1`` even when that is lower, as a sync from a loaded
    source alone does.
    """
    if not frames:
        raise ValueError("id_high_water needs at least one frame")
    maxima = None
    for f in frames:
        part = f.agg(F.max(F.col(id_col).cast("long")).alias("max_id"))
        maxima = part if maxima is None else maxima.unionByName(part)
    top = maxima.agg(F.max("max_id").alias("max_id"))
    nxt = (F.coalesce(F.col("max_id") + 1, F.lit(current)) if allow_rewind
           else F.greatest(F.lit(current).cast("long"), F.col("max_id") + 1))
    return top.select(F.col("max_id"), nxt.cast("long").alias("next_id"))


def next_id_value(frames: Sequence[DataFrame], current: int = 1, id_col: str = "t_id") -> int:
    """The counter after a sync, as a Python int (one aggregate row reaches the driver)."""
    return int(id_high_water(frames, current, id_col=id_col).first()["next_id"])
