"""Keeping what one process holds at a time within bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few dozen bytes that every executor can hold in its memory.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast where it has at most ``rows`` rows; else a shuffle join takes it."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


#: Texts sent to a Python worker at once; Spark's own 10,000 long texts crowd an executor's memory.
TEXTS_A_BATCH = 500


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to pass at most TEXTS_A_BATCH rows to Python at once."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(key)) <= TEXTS_A_BATCH:
        conf.set(key, TEXTS_A_BATCH)
    return df
