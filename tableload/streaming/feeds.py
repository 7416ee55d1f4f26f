"""Feeds read as Structured Streaming sources and applied batch by batch.

Each micro-batch goes through ``foreachBatch`` to the same checked loaders as
the batch jobs. Exactly-once comes from the target store, not from the sink:
every commit records the last applied ``batch_no`` and the id counter, so a
micro-batch replayed after a restart skips what is already recorded. No
watermark is set, so late rows (readings whose times fall inside the stored
history) are merged like any other and never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_feed_stream(spark: SparkSession, base: str, name: str, schema: T.StructType,
                     files_per_trigger: int | None = None) -> DataFrame:
    """``base/name.parquet`` as a streaming source with a declared schema.

    A folder of Parquet files is streamed file by file; a single file is picked
    out of its folder with a glob filter.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_until_drained(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming load failed: {error}")


def running_max(stream: DataFrame, column: str, sink: Callable[[int | None], None], checkpoint: str) -> None:
    """Keep the largest non-NULL ``column`` seen so far in streaming state and
    hand it to ``sink`` after every micro-batch."""
    agg = stream.agg(F.max(column).alias("_max"))

    def apply(df: DataFrame, epoch: int) -> None:
        row = df.first()
        sink(None if row is None else row["_max"])

    query = (agg.writeStream.outputMode("complete").foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming counter failed: {error}")
