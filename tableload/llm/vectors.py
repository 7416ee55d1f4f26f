"""All pairs of close vectors by a dual traversal of cover trees.

On unit vectors a cosine of at least c means a distance of at most sqrt(2 - 2c). The
vectors are spread over nodes around sampled centres. Two nodes can only hold a close
pair where their centres are no further apart than both covering radii and that
distance together, so other pairs of nodes are left out. Large nodes are cut into
blocks. Each pair of blocks is a task: it covers both blocks with balls whose radii
halve from level to level, goes down both trees at once, drops pairs of balls by the
same bound, and compares the vectors that remain. The result is exact.

In a pair of blocks the links are counted and joined up to stars there, so close
vectors are never listed pair by pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.llm.components import connected_components

BLOCK_ROWS = 4096
MOST_NODES = 1024
LEVELS = 2
STRIPE = 1024


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors as the rows of a double-precision matrix."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = np.asarray(flat.flatten(), dtype=float).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def _may_meet(a: np.ndarray, b: np.ndarray, reach_a: np.ndarray | float, reach_b: np.ndarray | float) -> np.ndarray:
    """For all rows of ``a`` and ``b``, whether they are at most both reaches apart.

    |x - y| <= r + s means x.y + r^2/2 + rs + s^2/2 >= 1 for unit vectors, so one matrix
    product in single precision tells. Its rounding error is allowed for: pairs just
    beyond the limit may pass, none within it is missed.
    """
    r, s = np.broadcast_to(reach_a, len(a)), np.broadcast_to(reach_b, len(b))
    left = np.column_stack([a, r, r**2 / 2, np.ones(len(a))]).astype(np.float32)
    right = np.column_stack([b, s, np.ones(len(b)), s**2 / 2]).astype(np.float32)
    return left @ right.T >= 1 - 4 * left.shape[1] * np.finfo(np.float32).eps


@dataclass
class Ball:
    """One level: the rows that are centres, the farthest descendant of each, and their members (rows of the level below)."""

    centres: np.ndarray
    radius: np.ndarray
    members: list[np.ndarray]


def cover_tree(rows: np.ndarray, top: float, levels: int = LEVELS) -> list[Ball]:
    """Balls of radius ``top``, then half of it, and so on, from the coarsest level down.

    Built from below: the centres of a level are chosen among those of the finer one,
    each at least the level's radius from the others.
    """
    below, reach = np.arange(len(rows)), np.zeros(len(rows))
    tree = []
    for level in reversed(range(levels)):
        size = top / 2**level
        open_, centres, radius, members = np.ones(len(below), dtype=bool), [], [], []
        for start in range(0, len(below), STRIPE):
            near = _may_meet(rows[below[start : start + STRIPE]], rows[below], size, 0.0)
            for k in range(len(near)):
                if open_[start + k]:
                    inside = np.flatnonzero(open_ & near[k])
                    open_[inside] = False
                    centre = below[start + k]
                    centres.append(centre)
                    radius.append((_distances(rows[below[inside]], rows[centre]) + reach[inside]).max() if len(inside) > 1 else reach[start + k])
                    members.append(inside)
        below, reach = np.array(centres), np.array(radius)
        tree.insert(0, Ball(below, reach, members))
    return tree


def close_pairs(a: np.ndarray, b: np.ndarray, tree_a: list[Ball], tree_b: list[Ball], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(i, j) of all rows of ``a`` and ``b`` whose cosine is at least ``cosine``."""
    most = math.sqrt(2 - 2 * cosine) + 1e-7
    top_a, top_b = tree_a[0], tree_b[0]
    left, right = [], []
    for start in range(0, len(top_a.centres), STRIPE):
        part = slice(start, start + STRIPE)
        near = _may_meet(a[top_a.centres[part]], b[top_b.centres], top_a.radius[part], top_b.radius + most)
        for x, y in zip(*np.nonzero(near), strict=True):
            _descend(a, b, tree_a, tree_b, 0, start + x, y, cosine, most, left, right)
    empty = np.zeros(0, dtype=int)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _descend(a, b, tree_a, tree_b, level, x, y, cosine, most, left, right) -> None:
    in_a, in_b = tree_a[level].members[x], tree_b[level].members[y]
    if level + 1 == len(tree_a):
        i, j = np.nonzero(a[in_a] @ b[in_b].T >= cosine)
        if len(i):
            left.append(in_a[i])
            right.append(in_b[j])
        return
    finer_a, finer_b = tree_a[level + 1], tree_b[level + 1]
    near = _distances(a[finer_a.centres[in_a]], b[finer_b.centres[in_b]]) <= finer_a.radius[in_a, None] + finer_b.radius[in_b] + most
    for p, q in zip(*np.nonzero(near), strict=True):
        _descend(a, b, tree_a, tree_b, level + 1, in_a[p], in_b[q], cosine, most, left, right)


def _first_reached(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches through the links (i, j)."""
    first = np.arange(count)
    while len(i):
        new = first.copy()
        least = np.minimum(first[i], first[j])
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == first).all():
            break
        first = new
    return first


def _block_links(cosine: float):
    top = 2.0 ** math.ceil(math.log2(max(1e-6, math.sqrt(2 - 2 * cosine))))

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("rep")
        rows, reps, copies = _matrix(table["embedding"]), np.asarray(table["rep"]), np.asarray(table["copies"])
        own = np.asarray(table["own"])
        a = np.flatnonzero(own == own.min())
        b = np.flatnonzero(own != own.min())
        if table["i"][0].as_py() == table["j"][0].as_py():
            tree = cover_tree(rows, top)
            i, j = close_pairs(rows, rows, tree, tree, cosine)
            i, j = i[i != j], j[i != j]
            count = np.bincount(i, copies[j], len(rows))
        elif len(a) and len(b):
            i, j = close_pairs(rows[a], rows[b], cover_tree(rows[a], top), cover_tree(rows[b], top), cosine)
            i, j = a[i], b[j]
            count = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        else:
            i = j = np.zeros(0, dtype=int)
            count = np.zeros(len(rows))
        first, some = _first_reached(len(rows), i, j), count > 0
        return pa.table({"rep": reps[some], "links": count[some].astype(np.int64), "first": reps[first[some]]})

    return links


def _usable(vector: str):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding) by the links between those with a cosine of at least ``cosine``.

    Returns a row per row of ``vectors``: vec_id, n_links (how many other rows it links
    to directly), component_id (the smallest vec_id reachable through links, itself
    included) and kept (whether that is its own). A vector that is NULL, empty, zero or
    has a NULL or non-finite component links with nothing, nor does a row without
    vec_id; vectors of different lengths do not link. Other columns are ignored.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = given.where(_usable("embedding") & F.col("vec_id").isNotNull())
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    sizes = classes.groupBy(F.size("embedding").alias("dim")).count()
    found = [_links_of_length(classes.where(F.size("embedding") == r["dim"]), r["count"], cosine) for r in sizes.collect()]  # a few lengths
    key = [F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g")]
    links = found[0] if found else None
    for more in found[1:]:
        links = links.union(more)
    if links is None:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = links.checkpoint()
    components = connected_components(links.select(F.col("rep").alias("a"), F.col("first").alias("b")))
    counted = classes.select(*key, "rep", "copies").join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
    known = counted.join(components, F.col("rep") == F.col("node"), "left").where("copies > 1 or links is not null")
    known = known.select("h", "g", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component"))
    rows = given.select("vec_id", F.when(F.col("vec_id").isNotNull(), key[0]).alias("h"), key[1]).join(known, ["h", "g"], "left")
    out = rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links_of_length(classes: DataFrame, count: int, cosine: float) -> DataFrame:
    """(rep, links, first) for the close pairs among ``classes``, whose vectors all have one length."""
    nodes = min(MOST_NODES, -(-count // BLOCK_ROWS))
    centres = _matrix(classes.orderBy(F.xxhash64("rep"), "rep").limit(nodes).select("embedding").toArrow()["embedding"])

    @F.arrow_udf(T.StructType([T.StructField("node", T.IntegerType()), T.StructField("far", T.DoubleType())]))
    def nearest(embedding: pa.Array) -> pa.Array:
        if not len(embedding):
            return pa.array([], pa.struct([("node", pa.int32()), ("far", pa.float64())]))
        away = _distances(_matrix(embedding), centres)
        node = away.argmin(axis=1)
        return pa.StructArray.from_arrays([pa.array(node.astype(np.int32)), pa.array(away[np.arange(len(away)), node])], names=["node", "far"])

    placed = classes.select("*", nearest("embedding").alias("at")).select(*classes.columns, "at.*").checkpoint()
    spread = {r["node"]: r for r in placed.groupBy("node").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect()}  # at most MOST_NODES
    most = math.sqrt(2 - 2 * cosine) + 1e-7
    apart = _distances(centres, centres)
    pairs = [(a, b, -(-spread[a]["n"] // BLOCK_ROWS), -(-spread[b]["n"] // BLOCK_ROWS))
             for a in spread for b in spread if apart[a, b] <= spread[a]["far"] + spread[b]["far"] + most]
    near = classes.sparkSession.createDataFrame(pairs, "node int, partner int, own_blocks int, blocks int")
    block = F.pmod(F.xxhash64("rep"), F.col("own_blocks")) + F.shiftleft(F.col("node").cast("long"), 32)
    dealt = placed.join(F.broadcast(near), "node").withColumn("own", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    other = F.col("part") + F.shiftleft(F.col("partner").cast("long"), 32)
    dealt = dealt.select(F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), "own", "rep", "copies", "embedding")
    return dealt.groupBy("i", "j").applyInArrow(_block_links(cosine), "rep long, links long, first long")
