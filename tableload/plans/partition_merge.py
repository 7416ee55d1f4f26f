"""Batch-wise upserts into a partitioned table that rewrite only the partitions they change.

A step takes some batches, reads the partitions their keys can lie in, and settles them
like any batch-wise upsert. Of the other partitions only ids and keys are read, to see
that no id is taken twice. What the batches changed is written first, then the new
content of the changed partitions, and only then does Spark overwrite these in the table.
A small table beside it lists the steps. A load that stops before its step is listed
starts that step anew; one that stops later writes the finished content again. Readers
may see some of a step's partitions before others.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.plans import batch_upsert, changes, loads
from tableload.plans.batch_upsert import BATCH
from tableload.plans.target import TargetSchema
from tableload.sources.partitioned import PartitionedTable

STEP_SCHEMA = "step int, folder string, last_batch long, next_id long, applied boolean"


class PartitionMerge:
    """Merges feeds into ``table``, whose keys, rules and parents ``schema`` knows; keeps its steps under ``folder``."""

    def __init__(self, schema: TargetSchema, table: PartitionedTable, rules: loads.UpsertRules, folder: str):
        self.schema, self.table, self.rules, self.folder = schema, table, rules, folder.rstrip("/")
        self.spark = schema.spark
        self._list([])

    def _list(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, STEP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/steps")

    def steps(self) -> list:
        """The steps so far, in order; a row per step."""
        rows = self.spark.read.schema(STEP_SCHEMA).parquet(f"{self.folder}/steps").groupBy("step").agg(
            F.max_by("folder", "applied").alias("folder"), F.max("last_batch").alias("last_batch"), F.max("next_id").alias("next_id"),
            F.max("applied").alias("applied"))
        return sorted(rows.collect(), key=lambda r: r["step"])

    def _apply(self, step) -> None:
        """Put a step's finished partitions into the table; doing so again changes nothing."""
        self.table.take_over(f"{step[1]}/rows")
        self._list([(*step[:4], True)])

    def _gathered(self, name: str, like: DataFrame) -> DataFrame:
        folders = [f"{s['folder']}/{name}" for s in self.steps()]
        return self.spark.read.schema(like.schema).parquet(*folders) if folders else like

    def changes(self) -> DataFrame:
        """What every accepted batch changed: ``batch_no``, ``before`` and ``after``."""
        return self._gathered("changes", changes.none_of(self.spark, self.table.schema))

    def verdicts(self) -> DataFrame:
        """The batches merged or rejected so far, with the rules they broke."""
        return self._gathered("verdicts", self.spark.createDataFrame([], loads.VERDICT_SCHEMA))

    def merge(self, feed: DataFrame, metadata: Sequence[str] = (), carry: Sequence[str] = (),
              batches_a_step: int = loads.BATCHES_A_COMMIT) -> None:
        """Merge the batches of ``feed`` that come after the last one merged; see :func:`tableload.plans.loads.upsert_feed`."""
        rules, table = self.rules, self.table
        spec = self.schema.catalog[rules.table]
        incoming = loads.incoming_batches(feed, spec, rules, metadata, carry)
        counter = max(self.schema.counter(), loads.supplied_above(feed, None, spec.id_col))
        steps = self.steps()
        if steps and not steps[-1]["applied"]:
            self._apply(steps[-1])
        done, number = (steps[-1]["last_batch"], len(steps)) if steps else (None, 0)
        counter = max([counter, *(s["next_id"] for s in steps)]) if steps else max(counter, loads.supplied_above(table.read(), None, spec.id_col))
        one_by_one_to = None
        while True:
            pending = incoming if done is None else incoming.filter(F.col(BATCH) > F.lit(done))
            alone = one_by_one_to is not None and (done is None or done < one_by_one_to)
            upcoming = loads.next_batches(pending, BATCH, 1 if alone else batches_a_step)
            if not upcoming:
                return
            pending = pending.filter(F.col(BATCH) <= F.lit(upcoming[-1]))
            target = loads.upsert_target(self.schema, self.schema.state(), pending, rules, table.read(table.parts_of(pending)), table.read())
            settled = batch_upsert.settle_upsert(self.spark, pending, target, counter, list(rules.id_order), len(upcoming) == 1, capture=True)
            if settled is None:
                one_by_one_to = upcoming[-1]
                continue
            folder = f"{self.folder}/step-{uuid.uuid4().hex}"
            changes.from_settled(settled.rows, spec).write.parquet(f"{folder}/changes")
            loads.verdict_report(self.spark, pending, spec, settled).write.parquet(f"{folder}/verdicts")
            log = self.spark.read.parquet(f"{folder}/changes")
            touched = table.parts_of(log, "after.")
            table.write(changes.apply_changes(table.read(touched), log, target.keys, spec.id_col), f"{folder}/rows")
            done, counter = upcoming[-1], settled.next_id
            step = (number, folder, done, counter, False)
            self._list([step])
            self._apply(step)
            number += 1
