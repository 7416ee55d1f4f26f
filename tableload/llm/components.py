"""Connected components of a large graph, as DataFrame joins.

Alternates two steps until nothing changes: every node points its larger
neighbours at its smallest one, then its smaller neighbours. Edges never
outnumber the input, no node's neighbours are gathered in one task, and every
round is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.sources.scratch import ensure_checkpoint_dir


def _point_at_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace edges (a, b) by (neighbour, smallest of the neighbourhood)."""
    if larger:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge in ``edges`` (a, b).

    A component is named by its smallest node. Loops and rows with a NULL end are
    ignored, repeated edges count once; no edges give an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a <> b")
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        edges = _point_at_smallest(_point_at_smallest(edges, larger=True), larger=False).checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = found
