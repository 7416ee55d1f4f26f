"""Where jobs keep intermediate and versioned data.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``. Only
a local session without that setting (tests, a laptop) gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_dir(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name not used before, under the session's checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tableload/{name}-{uuid.uuid4().hex[:12]}"
