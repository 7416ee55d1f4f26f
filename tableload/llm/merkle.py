"""A hash tree over a corpus, with a proof for every document.

Documents are the leaves, ordered by id within their source. FANOUT neighbours at a
time become one node, until each source has one digest and, in the same way, the
corpus has one. A changed document no longer leads to that root.

Leaves find their places without being sorted. Per source, a bitmap says which ids
exist, in words of 64 ids; a directory counts the ids before each word. A leaf's place
is that count plus the set bits before its own. The directory has several levels of up
to 32,768 entries, so however large a source is, its counts are added up in many tasks.
Places then say which leaves share a node, so every level is one grouping by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableload.llm.sizes import broadcast_if_small
from tableload.operators.ids import dense_index
from tableload.sources.scratch import ensure_checkpoint_dir

FANOUT = 16
#: Ids of a bitmap word, and entries that a level of the directory adds up at once, in bits.
WORD_BITS, LEVEL_BITS = 6, 15
_LOWEST = -(2**63)


def content_digest(*columns: str | Column) -> Column:
    """sha256 over the values in turn: NULL as '-', others as their UTF-8 byte count, ':' and text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _id_words(doc_id: Column) -> Column:
    """The number of the bitmap word an id belongs to, 0 for NULL; ascends with the id."""
    ordered = doc_id.cast("long").bitwiseXOR(F.lit(_LOWEST))
    return F.coalesce(F.shiftrightunsigned(ordered, WORD_BITS) + 1, F.lit(0).cast("long"))


def id_directory(ids: DataFrame) -> DataFrame:
    """Per source and bitmap word of ``ids`` (_group, _id): its bits, the number of rows before it and whether no id repeats."""
    bit = F.expr("shiftleft(1L, cast(_id & 63 as int))")
    words = ids.groupBy("_group", _id_words(F.col("_id")).alias("_word")).agg(F.bit_or(bit).alias("_bits"), F.count(F.lit(1)).alias("_rows"))
    words = words.withColumn("_single", F.coalesce(F.bit_count("_bits") == F.col("_rows"), F.lit(False))).checkpoint()
    low, high = words.agg(F.min("_word"), F.max("_word")).first() or (None, None)
    if low is None:
        return words.withColumn("_before", F.lit(0).cast("long"))
    counts, shift, levels = words.select("_group", F.col("_word").alias("_part"), F.col("_rows").alias("_n")), 0, []
    while True:
        above = F.shiftright("_part", LEVEL_BITS)
        earlier = Window.partitionBy("_group", above).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        levels.append(counts.select(F.col("_group").alias(f"_g{shift}"), F.col("_part").alias(f"_p{shift}"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(f"_b{shift}")))
        if low >> (shift + LEVEL_BITS) == high >> (shift + LEVEL_BITS):
            break
        counts = counts.groupBy("_group", above.alias("_part")).agg(F.sum("_n").alias("_n"))
        shift += LEVEL_BITS
    for k, level in enumerate(levels):
        s = k * LEVEL_BITS
        words = words.join(level, (F.col("_group") == F.col(f"_g{s}")) & (F.shiftright("_word", s) == F.col(f"_p{s}")))
    before = reduce(Column.__add__, [F.col(f"_b{k * LEVEL_BITS}") for k in range(len(levels))])
    return words.select("_group", "_word", "_bits", "_single", before.alias("_before"))


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (_group, _id, _digest, ...) with ``_place``: 0, 1, ... by id within each group, NULL first.

    Rows that share an id go by their digests.
    """
    directory = id_directory(leaves.select("_group", "_id")).checkpoint()
    found = leaves.withColumn("_word", _id_words(F.col("_id"))).join(directory, ["_group", "_word"])
    below = F.expr("_bits & ~shiftleft(-1L, cast(_id & 63 as int))")
    placed = found.where("_single").withColumn("_place", F.col("_before") + F.bit_count(below))
    if directory.where("not _single").limit(1).count():
        within = Window.partitionBy("_group", "_word").orderBy(F.col("_id").asc_nulls_first(), "_digest")
        placed = placed.unionByName(found.where("not _single").withColumn("_place", F.col("_before") + F.row_number().over(within) - 1))
    return placed.select(*leaves.columns, "_place")


def _digests(members: str, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.transform(F.slice(members, start, length), lambda m: m["_digest"]), "")


def _run(nodes: DataFrame, count: Column) -> DataFrame:
    """The runs of FANOUT neighbours in ``nodes`` (_group, _place, _digest, _total, ...): their members and digest.

    ``count`` is the number of nodes of a group; a node that is alone keeps its digest.
    """
    keys = {"_group", "_total"}
    members = F.sort_array(F.collect_list(F.struct("_place", *[c for c in nodes.columns if c not in {*keys, "_place"}])))
    runs = nodes.groupBy("_group", "_total", F.floor(F.col("_place") / FANOUT).cast("long").alias("_run")).agg(members.alias("_members"))
    return runs.withColumn("_digest", F.when(count == 1, F.element_at("_members", 1)["_digest"]).otherwise(F.sha2(_digests("_members", 1, FANOUT), 256)))


def _climb(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """(runs of each level, the last level) of the trees over ``nodes``, of which a group has ``most`` at most."""
    levels, width = [], 1
    while True:
        runs = _run(nodes, F.ceil(F.col("_total") / width)).checkpoint()
        levels.append(runs)
        nodes = runs.select("_group", "_total", F.col("_run").alias("_place"), "_digest")
        width *= FANOUT
        if width >= most:
            return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The members of the lowest runs, each with its path: that of its tree's top in ``tops`` (_group, _path, ...) after its own."""
    at = tops.withColumn("_at", F.lit(0).cast("long"))
    carried = [c for c in tops.columns if c not in ("_group", "_path")]
    for k in reversed(range(len(levels))):
        alone = F.ceil(F.col("_total") / FANOUT**k) == 1
        runs = levels[k].withColumnRenamed("_run", "_at").drop("_digest")
        members = runs.join(at, ["_group", "_at"]).select("*", F.posexplode("_members").alias("_k", "_member"))
        step = F.struct(_digests("_members", 1, F.col("_k")).alias("left"), _digests("_members", F.col("_k") + 2, FANOUT).alias("right"))
        path = F.when(alone, F.col("_path")).otherwise(F.concat(F.array(step), F.col("_path")))
        at = members.select("_group", F.col("_member._place").alias("_at"), path.alias("_path"), *carried, "_member")
        if k:
            at = at.drop("_member")
    return at


def root_from(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to, given the digests beside it on every level."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: Column | str) -> Column:
    """sha256 over all digests beside a leaf's way to the root, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def merkle_proofs(rows: DataFrame, leaf: str = "leaf", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """The hash tree over ``rows``: per row its columns as ``row``, its ``place`` in its source, ``subroot``, ``root`` and ``path``.

    ``leaf`` names the column with a row's own digest. ``path`` holds, from the leaf up,
    the digests left and right of the way to the root. Sources go by their UTF-8 bytes,
    NULL first. Every row is a leaf: rows that share an id, or have none, stand side by
    side by their digests. An empty table gives no rows. Pass narrow rows, as they are
    shuffled whole.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    group = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("_group"), F.col(doc_id).alias("_id"), F.col(leaf).alias("_digest"), F.struct("*").alias("_row"))
    totals = leaves.groupBy("_group").agg(F.count(F.lit(1)).alias("_total")).checkpoint()
    most = totals.agg(F.max("_total")).first()[0] or 1
    placed = with_places(leaves).drop("_id").join(broadcast_if_small(totals), "_group")
    levels, tops = _climb(placed, most)
    numbered, sources = dense_index(tops.select("_group", "_digest"), ["_group"], "_place")
    top = numbered.select(F.lit(0).alias("_group"), F.lit(sources).cast("long").alias("_total"), "_place", "_digest", F.col("_group").alias("_source"))
    upper, root = _climb(top, sources)
    start = root.select("_group", F.col("_digest").alias("_root"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("_path"))
    tops = _descend(upper, start).select(F.col("_member._source").alias("_group"), F.col("_member._digest").alias("_subroot"), "_root", "_path")
    return _descend(levels, tops).select(F.col("_member._row").alias("row"), F.col("_at").alias("place"), F.col("_subroot").alias("subroot"),
                                         F.col("_root").alias("root"), F.col("_path").alias("path"))
