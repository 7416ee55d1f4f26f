"""Near-duplicate documents by fast similarity sketching.

A document is the set of its five-word shingles. Its sketch has one value per bin:
in round after round every shingle drops a value into a hashed bin until no bin is
empty, and after as many rounds as bins the rest are filled one by one. Two sketches
agree in a bin with the sets' Jaccard similarity as probability, with the spread of
independent trials. Runs of equal bins (bands) nominate candidates, and links are
confirmed on the full shingle sets.

Exact copies are compared once. The members of all buckets with the same smallest
document are compared together, so a family of copies that shares many bands is not
compared once per band. Large groups are cut into blocks of bounded size, each a task
of its own. As all members resemble the smallest document, every block is first compared
with that one; only members without a link to it then meet the other blocks. Tasks report
a star per group of linked documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.llm.components import connected_components
from tableload.llm.sizes import broadcast_if_small, small_batches
from tableload.llm.wordhash import mix, shingle_sets, text_pieces

SHINGLE_WORDS = 5
#: Of 26 bands of 5 bins, at least one agrees for all but one in four million pairs at a similarity of 0.85.
BANDS, BAND_BINS = 26, 5
BINS = BANDS * BAND_BINS
#: A block has about this many documents, or fewer where they have more shingles than this (16 MB of hashes).
BLOCK_ROWS, BLOCK_SHINGLES = 256, 1 << 21
#: Sets are sketched in portions of about this many shingles, to bound a worker's memory.
SKETCHED_AT_ONCE = 1 << 16
_EMPTY = np.uint64(2**64 - 1)
_SALTS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))


def sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of BINS values per set; set i has the hashes offsets[i]:offsets[i + 1] and is not empty."""
    count = len(offsets) - 1
    found = np.full(count * BINS, _EMPTY)
    owner = np.repeat(np.arange(count), np.diff(offsets))
    for turn in range(2 * BINS):
        if not len(owner):
            break
        hashed = mix(shingles + _SALTS[turn])
        place = (hashed >> np.uint64(40)) % np.uint64(BINS) if turn < BINS else np.full(len(hashed), turn - BINS, np.uint64)
        # The round in the high bits: a later round never replaces a value.
        value = (np.uint64(turn) << np.uint64(54)) | (mix(hashed) >> np.uint64(10))
        np.minimum.at(found, owner * BINS + place.astype(np.int64), value)
        open_sets = (found.reshape(count, BINS) == _EMPTY).any(axis=1)
        rest = open_sets[owner]
        shingles, owner = shingles[rest], owner[rest]
    return found.reshape(count, BINS)


def _bands(sketch: np.ndarray) -> np.ndarray:
    steps = mix(np.arange(1, BAND_BINS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((sketch.reshape(-1, BANDS, BAND_BINS) * steps).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


@F.arrow_udf(T.StructType([T.StructField("sequence", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))]))
def _signatures(texts: pa.Array) -> pa.Array:
    """Per text the hash of its word sequence, its number of shingles and its band hashes."""
    sequences, sizes, bands = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, part in text_pieces(texts):
        shingles, offsets, sequence = shingle_sets(part, SHINGLE_WORDS)
        n = np.diff(offsets)
        full = np.concatenate([[0], np.cumsum(n[n > 0])])
        sequences.append(sequence.view(np.int64))
        sizes.append(n)
        bands.append(_bands(sketches(shingles, full)).view(np.int64).ravel())
    n = np.concatenate(sizes)
    ends = np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(bands)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sequences)), pa.array(n), lists], names=["sequence", "n_shingles", "bands"])


@F.arrow_udf(T.StructType([T.StructField("sequence", T.LongType()), T.StructField("shingles", T.BinaryType())]))
def _shingles(texts: pa.Array) -> pa.Array:
    sequences, sets = [np.zeros(0, np.int64)], []
    for _, part in text_pieces(texts):
        shingles, offsets, sequence = shingle_sets(part, SHINGLE_WORDS)
        sequences.append(sequence.view(np.int64))
        sets += [shingles[s:e].tobytes() for s, e in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sequences)), pa.array(sets, pa.binary())], names=["sequence", "shingles"])


def linked_stars(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For every set the first one it is linked to, directly or through others, itself if none.

    Sets link where 100 * shared >= percent * all of their shingles. Where ``side`` has
    two values, only sets of different sides are compared. Pairs already joined
    through others are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    portions = np.flatnonzero(np.diff(np.cumsum(sizes) // SKETCHED_AT_ONCE, prepend=-1))
    sketch = np.concatenate([
        sketches(np.concatenate(sets[a:b]), np.concatenate([[0], np.cumsum(sizes[a:b])])).astype(np.uint32)
        for a, b in zip(portions, [*portions[1:], len(sets)], strict=True)])
    share = percent / 100
    least = (share - 5 * np.sqrt(share * (1 - share) / BINS)) * BINS
    group = np.arange(len(sets))
    two_sided = side.min() != side.max()
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        near = (group[rest] != group[i]) & (np.minimum(sizes[rest], sizes[i]) >= share * np.maximum(sizes[rest], sizes[i]) - 1e-6)
        if two_sided:
            near &= side[rest] != side[i]
        others = np.flatnonzero(near) + i + 1
        agree = (sketch[others] == sketch[i]).sum(axis=1)
        order = np.argsort(-agree, kind="stable")
        for j in others[order[agree[order] >= least]]:
            if group[j] != group[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    group[group == max(group[i], group[j])] = min(group[i], group[j])
    return group


def _compare(dealt: DataFrame, percent: int) -> DataFrame:
    """Links (pivot, a, b) within each task (pivot, i, j) of ``dealt``, a star per linked group; see linked_stars for ``side``."""
    def link(table: pa.Table) -> pa.Table:
        ids = np.asarray(table["doc_id"])
        order = np.argsort(ids)
        ids, column = ids[order], table["shingles"]
        sets = [np.frombuffer(column[int(i)].as_buffer(), dtype=np.uint64) for i in order]  # views, not copies
        first = linked_stars(sets, np.asarray(table["side"])[order], percent) if len(sets) > 1 else np.arange(len(sets))
        joined = first != np.arange(len(ids))
        return pa.table({"pivot": np.asarray(table["pivot"])[: joined.sum()], "a": ids[joined], "b": ids[first[joined]]})

    return dealt.groupBy("pivot", "i", "j").applyInArrow(link, "pivot long, a long, b long")


def _blocks(counted: Column) -> Column:
    """The number of blocks that the documents with ``counted`` make up."""
    shingles = F.coalesce(F.sum(F.when(counted, F.col("n_shingles"))), F.lit(0))
    return F.ceil(F.greatest(F.count_if(counted) / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")


def _block_of(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _up_to(blocks: Column, task: Callable[[Column], Column]) -> Column:
    """``task`` of every number below ``blocks``."""
    return F.transform(F.slice(F.sequence(F.lit(0), blocks), 1, blocks), task)


def _task(i: Column, j: Column, side: Column) -> Column:
    return F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), side.cast("int").alias("side"))


def _links(groups: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) between the members of ``groups`` (pivot, doc_id, n_shingles), a star per linked group and task.

    ``sets_of`` gives (doc_id, shingles) for a frame of doc_id. The pivot is a member itself.
    """
    zero = F.lit(0)
    large = groups.groupBy("pivot").agg(_blocks(F.lit(True)).alias("blocks")).where("blocks > 1").checkpoint()
    placed = groups.join(broadcast_if_small(large), "pivot", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    tasks = F.when(F.col("doc_id") == F.col("pivot"), _up_to(F.col("blocks"), lambda k: _task(k, zero, zero)))
    placed = placed.select("pivot", "doc_id", tasks.otherwise(F.array(_task(_block_of(F.col("blocks")), zero, zero))).alias("tasks"))

    def dealt(members: DataFrame) -> DataFrame:
        sets = sets_of(members.select("doc_id").distinct())
        return members.join(sets, "doc_id").select("pivot", "doc_id", "shingles", F.inline("tasks"))

    links = _compare(dealt(placed), percent).checkpoint()
    joined = links.where("b = pivot").select("pivot", F.col("a").alias("doc_id"), F.lit(True).alias("joined")).distinct()
    members = groups.where("doc_id <> pivot").join(broadcast_if_small(large.select("pivot")), "pivot", "left_semi")
    members = members.join(joined, ["pivot", "doc_id"], "left").withColumn("joined", F.col("joined").isNotNull()).checkpoint()
    sizes = members.groupBy("pivot").agg(_blocks(~F.col("joined")).alias("apart"), _blocks(F.col("joined")).alias("near")).where("apart > 0").checkpoint()
    if sizes.isEmpty():
        return links.select("a", "b")
    # Members joined to the pivot are in one component already and need not meet each other.
    apart, near = F.col("apart"), F.col("near")
    own, there = _block_of(apart), _block_of(F.greatest(near, F.lit(1)))
    among = _up_to(apart, lambda k: _task(F.least(own, k), F.greatest(own, k), own))
    across = _up_to(near, lambda k: _task(own, -1 - k, zero))
    tasks = F.when(F.col("joined"), _up_to(apart, lambda k: _task(k, -1 - there, F.lit(1)))).otherwise(F.concat(among, across))
    rest = members.join(broadcast_if_small(sizes), "pivot").select("pivot", "doc_id", tasks.alias("tasks"))
    return links.unionByName(_compare(dealt(rest), percent)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group ``docs`` (doc_id, text) by the near-duplicate links between them.

    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id reachable through links, itself included) and kept (whether that is its
    own). Documents link where they share ``percent`` of all their shingles. A text
    with fewer than five words is one shingle; NULL, empty and blank texts have none
    and link with nothing, nor does a row without doc_id. Rows repeated under one
    doc_id are one document. Other columns are ignored.
    """
    marked = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), _signatures("text").alias("s")).select("doc_id", "s.*")
    marked = marked.checkpoint()
    classes = marked.where("n_shingles > 0 and doc_id is not null").groupBy("sequence", "bands").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"))
    classes = classes.checkpoint()
    banded = classes.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("rep").alias("pivot"), F.max("rep").alias("last")).where("pivot < last")
    groups = banded.join(shared, "bucket").select("pivot", F.col("rep").alias("doc_id"), "n_shingles").distinct().checkpoint()
    known = classes.select(F.col("rep").alias("doc_id"), "sequence")

    def sets_of(ids: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(broadcast_if_small(ids), "doc_id", "left_semi")
        sets = texts.select("doc_id", _shingles("text").alias("s")).select("doc_id", "s.*")
        return sets.join(known, ["doc_id", "sequence"], "left_semi").dropDuplicates(["doc_id", "sequence"]).drop("sequence")

    components = connected_components(_links(groups, sets_of, percent))

    found = classes.join(components, F.col("rep") == F.col("node"), "left").where("copies > 1 or component is not null")
    found = found.select("sequence", F.col("bands")[0].alias("band"), F.coalesce("component", "rep").alias("component"))
    rows = marked.select("doc_id", "n_shingles", "sequence", F.get("bands", F.lit(0)).alias("band"))
    joined = rows.join(found, ["sequence", "band"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near copies, in the same columns.

    Of rows repeated under one doc_id one stays. Rows without doc_id all stay.
    """
    judged = near_duplicates(docs, percent).where("doc_id is not null").groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    special = judged.where("not kept or rows > 1").checkpoint()
    once = docs.join(broadcast_if_small(special), "doc_id", "left_anti")
    again = docs.join(broadcast_if_small(special.where("kept")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.select(*docs.columns).unionByName(again.select(*docs.columns))
