"""Finding passages of benchmark items in documents by winnowing.

Of every ``WINDOW`` words in a row, the fingerprint is the smallest hash among their
``GRAM``-word grams. Two texts that share ``WINDOW`` words also share that window's
fingerprint, so joining the fingerprints of documents and items misses no shared
window. Each match is then extended to the windows around it, which are compared with
the items' windows word for word.

Words are runs of letters a-z, digits and characters beyond ASCII, after A-Z became
a-z. An item with fewer words than ``WINDOW`` counts as one window of all its words;
those are looked up by length. Everything runs on Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableload.llm.sizes import broadcast_if_small
from tableload.sources.scratch import ensure_checkpoint_dir

WINDOW = 10
GRAM = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A fingerprint is a hash in the high bits with its position in the low ones: no text has more words than they count.
PLACE_BITS = 30


def words(text: Column | str) -> Column:
    """The words of a text in order; none for NULL."""
    lowered = F.translate(F.col(text) if isinstance(text, str) else text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def each(array: Column | str) -> Column:
    """A row per element, and one with NULL where there is none.

    For a plain explode Spark first filters out rows with an empty array, and for that
    computes the array a second time, down at the scan.
    """
    return F.explode_outer(array)


def _grams(array: str, size: int, value) -> Column:
    """``value(gram, position)`` for every run of ``size`` words, positions from 0."""
    last = F.size(array) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: value(F.slice(array, i + 1, size), i))


def fingerprints(df: DataFrame, array: str) -> DataFrame:
    """One row per fingerprint: ``print`` (the hash part) and ``place`` of its gram, with the columns of ``df``."""
    packed = _grams(array, GRAM, lambda gram, i: F.shiftleft(F.shiftright(F.xxhash64(gram), PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long")))
    in_window = WINDOW - GRAM + 1
    starts = F.size("grams") - in_window
    least = F.when(starts >= 0, F.transform(F.sequence(F.lit(1), starts + 1), lambda i: F.array_min(F.slice("grams", i, in_window))))
    chosen = df.withColumn("grams", packed).withColumn("prints", F.array_distinct(least))
    found = chosen.select(*df.columns, each("prints").alias("p")).where("p is not null")
    return found.select(*df.columns, F.shiftright("p", PLACE_BITS).alias("print"), F.col("p").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("place"))


def _windows(items: DataFrame) -> DataFrame:
    """(item_id, size, words): the distinct windows of every item."""
    size = F.least(F.size("words"), F.lit(WINDOW))
    whole = items.where(F.size("words") > 0).withColumn("size", size)
    cut = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1), lambda i: F.array_join(F.slice("words", i, F.col("size")), " "))
    return whole.select("item_id", "size", each(F.array_distinct(cut)).alias("window")).distinct()


def matched_windows(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where windows of ``items`` (item_id, text) occur in ``docs`` (key columns and text).

    Returns (hits, owners): hits has the keys of docs, ``place``, ``size`` and
    ``window`` of every occurrence, owners the item ids of every window.
    """
    keys = [c for c in docs.columns if c != "text"]
    owners = _windows(items.select("item_id", words("text").alias("words"))).checkpoint()
    known = broadcast_if_small(owners.select("size", "window").distinct())
    body = docs.select(*keys, words("text").alias("words"))
    full = owners.where(F.col("size") == WINDOW).select(F.split("window", " ").alias("w"))
    prints = broadcast_if_small(fingerprints(full, "w").select("print").distinct())
    seeds = fingerprints(body, "words").join(prints, "print", "left_semi")
    first = F.greatest(F.col("place") - (WINDOW - GRAM), F.lit(0))
    last = F.least(F.col("place"), F.size("words") - WINDOW)
    around = seeds.select(*keys, each(F.transform(F.sequence(first, last), lambda i: F.struct(i.alias("place"), F.array_join(F.slice("words", i + 1, WINDOW), " ").alias("window")))).alias("w"))
    found = around.select(*keys, "w.*", F.lit(WINDOW).alias("size"))
    for row in owners.where(F.col("size") < WINDOW).select("size").distinct().collect():  # nine lengths at most
        short = _grams("words", row["size"], lambda gram, i: F.struct(i.alias("place"), F.array_join(gram, " ").alias("window")))
        found = found.union(body.select(*keys, each(short).alias("w")).where("w is not null").select(*keys, "w.*", F.lit(row["size"]).alias("size")))
    return found.join(known, ["size", "window"], "left_semi").distinct(), owners


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document consists of benchmark passages.

    Returns a row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words
    inside any occurrence of a window) and items (the sorted ids of the items whose
    windows occur). A NULL or empty text has no words; an item without words or with
    a NULL id matches nothing. Repeated rows, NULL ids included, each keep their row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    key = ["doc_id", "version"]
    hits, owners = matched_windows(keyed, items.where("item_id is not null").select("item_id", "text"))
    hits = hits.checkpoint()
    end = F.col("place") + F.col("size")
    before = Window.partitionBy(*key).orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest("place", F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = hits.select(*key, F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    named = hits.select(*key, "size", "window").distinct().join(owners, ["size", "window"]).select(*key, "item_id").distinct()
    named = named.groupBy(*key).agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("items"))
    both = covered.alias("c").join(named.alias("n"), F.expr("c.doc_id <=> n.doc_id and c.version = n.version")).select("c.*", "n.items")
    counted = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    joined = counted.alias("d").join(both.alias("h"), F.expr("d.doc_id <=> h.doc_id and d.version = h.version"), "left")
    return joined.select("d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmark_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and more) whose text has no window of ``items``, in the same columns."""
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    hits, _ = matched_windows(keyed, items.where("item_id is not null").select("item_id", "text"))
    found = broadcast_if_small(hits.select("doc_id", "version").distinct().checkpoint())
    # Packed into one column, the rows may have columns of any name.
    packed = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    return packed.join(found, same, "left_anti").select("row.*")
