"""Passages that documents share, allowing for small changes, by collinear chaining.

Seeds are hashes of GRAM words in a row, the smallest of every SPREAD neighbours, so
documents that share GRAM + SPREAD - 1 words share a seed. Each seed is matched with
its first occurrence in the corpus only; a passage held by a million documents gives a
million matches, not all their pairs. The phrases of a passage may first occur in
several older documents, so runs of RUN words are matched in the same way: they lead to
the document that has the passage as a whole. Within a pair of documents the matches are
chained in the order of both texts: a chain gains the words it covers and pays for
gaps, and a Fenwick tree finds each match's best predecessor.

Each seed carries MARK_BITS bits of each of the NEAR words before and after it. With
them a chain is aligned word by word: in the gaps between its seeds, from both sides, so
a word put in or left out costs itself only, and beyond its ends. Neighbouring chains
make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.llm.sizes import small_batches
from tableload.llm.wordhash import mix, shingle_positions, text_pieces, word_hashes

GRAM, SPREAD = 6, 6
#: Of the runs of RUN words, the smallest of every RUN_SPREAD neighbours: one in any 50 words.
RUN, RUN_SPREAD = 40, 11
#: What a chain pays per skipped word of either text.
GAP_COST = 0.25
#: Chains this many words apart belong to one passage.
JOIN_WORDS = 12
#: Words of a passage, at least; changed words at its ends are not part of it.
LEAST_WORDS = 45
#: Words between the outermost seeds of an unchanged passage of 50 words, at least.
LEAST_SEEDED = 50 - 2 * (SPREAD - 1)
#: Of a passage's words, this share is the same in its sources.
LEAST_MATCHED = 0.5
NEAR, MARK_BITS = 8, 4
#: For each pattern of equal neighbours, the nearest in the lowest bit: how far a passage
#: goes on among them. It ends with an equal word, and half of the words up to there are equal.
REACH = [max((k for k in range(1, NEAR + 1) if b >> k - 1 & 1 and 2 * (b & (1 << k) - 1).bit_count() >= k), default=0) for b in range(1 << NEAR)]


def _smallest(hashes: np.ndarray, spread: int) -> np.ndarray:
    """The places of the smallest of every ``spread`` neighbours."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(spread, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, places) of a text's seeds, from the hashes of its word runs in order.

    Every occurrence of a seed has the seed's key, so a copy is found however often
    either text repeats it. From the second occurrence on there is a key of its own
    too, so that texts with the same repeats also match in order.
    """
    if not len(hashes):
        return hashes, np.zeros(0, dtype=np.int64)
    places = _smallest(hashes, SPREAD)
    keys = hashes[places]
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    turn = np.arange(len(keys)) - np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    repeat = np.empty(len(keys), dtype=np.uint64)
    repeat[order] = turn
    again = repeat > 0
    return np.concatenate([keys, mix(keys[again] + repeat[again])]), np.concatenate([places, places[again]])


def marks(words: np.ndarray) -> np.ndarray:
    """For each place i up to NEAR past the end: marks of the words from i - NEAR to i - 1, the first in the lowest bits.

    ``words`` are hashes. The mark of a word is never 0, which stands for no word.
    """
    none = np.zeros(NEAR, dtype=np.uint64)
    own = np.concatenate([none, words % np.uint64((1 << MARK_BITS) - 1) + np.uint64(1), none])
    found = np.zeros(len(words) + NEAR + 1, dtype=np.uint64)
    for k in range(NEAR):
        found |= own[k : k + len(found)] << np.uint64(MARK_BITS * k)
    return found


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("seed", T.LongType()), T.StructField("place", T.IntegerType()), T.StructField("near", T.LongType())])))
def _seeds(texts: pa.Array) -> pa.Array:
    keys, places, near, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [0]
    half = np.uint64(NEAR * MARK_BITS)
    for _, part in text_pieces(texts):
        words, word_offsets = word_hashes(part)
        hashes, offsets = shingle_positions(part, GRAM)
        runs, run_offsets = shingle_positions(part, RUN)
        for i in range(len(part)):
            key, place = seeds(hashes[offsets[i] : offsets[i + 1]])
            own = runs[run_offsets[i] : run_offsets[i + 1]]
            run_place = _smallest(own, RUN_SPREAD) if len(own) else place[:0]
            # The lowest bit tells runs from seeds.
            keys += [key & ~np.uint64(1), own[run_place] | np.uint64(1)]
            places += [place, run_place]
            if len(key):
                around = marks(words[word_offsets[i] : word_offsets[i + 1]])
                near += [around[at] | around[at + width + NEAR] << half for at, width in ((place, GRAM), (run_place, RUN))]
            sizes.append(len(key) + len(run_place))
    fields = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(near).view(np.int64))]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(fields, names=["seed", "place", "near"]))


def _equal_marks(near: Column, other: Column) -> Column:
    """The lowest bit of each mark that is the same in both and not 0."""

    def any_bit(x: Column) -> Column:
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return x.bitwiseOR(F.shiftrightunsigned(x, 2))

    lowest = F.lit(sum(1 << MARK_BITS * k for k in range(2 * NEAR)))
    return any_bit(near).bitwiseAND(F.bitwise_not(any_bit(near.bitwiseXOR(other)))).bitwiseAND(lowest)


def equal_neighbours(bits: np.ndarray) -> np.ndarray:
    """From ``_equal_marks``: NEAR bits for the words before a seed, then NEAR for those after it, the nearest first."""
    found = np.zeros(len(bits), dtype=np.int64)
    for k in range(NEAR):
        found |= (bits >> MARK_BITS * k & 1) << NEAR - 1 - k
        found |= (bits >> MARK_BITS * (NEAR + k) & 1) << NEAR + k
    return found


def _equal_in_gap(gap: int, after: int, before: int) -> int:
    """How many of the ``gap`` words between two seeds are equal, by the neighbours after the first and before the second."""
    after &= (1 << gap) - 1
    if gap >= 2 * NEAR:
        return after.bit_count() + before.bit_count()
    from_start = sum(1 << gap - 1 - k for k in range(min(gap, NEAR)) if before >> k & 1)
    return (after | from_start).bit_count()


def chains(here: list[int], there: list[int], equal: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(start, end, start there, end there, matched words) of the chains among matches.

    ``here`` ascends; matches of one place go by ``there``, descending, so that no chain
    takes two. ``equal`` has each match's equal neighbours. Starts and ends are word numbers, ends exclusive. The best chains come
    first, and matches of words that they hold already are left out.
    """
    rank = {q: r + 1 for r, q in enumerate(sorted(set(there)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, previous = [0.0] * len(here), [-1] * len(here)
    for m, (p, q) in enumerate(zip(here, there, strict=True)):
        r, best = rank[q] - 1, (-np.inf, -1)
        while r:
            best = max(best, tree[r])
            r &= r - 1
        gain = GRAM
        if best[1] >= 0:
            value = best[0] - GAP_COST * (p + q)
            gain = min(GRAM, p - here[best[1]], q - there[best[1]])
            if value > 0:
                score[m], previous[m] = value, best[1]
        score[m] += gain if previous[m] >= 0 else GRAM
        # Costs count from the end of the match, so touching matches pay nothing.
        entry, r = (score[m] + GAP_COST * (p + q + 2 * SPREAD), m), rank[q]
        while r < len(tree):
            tree[r] = max(tree[r], entry)
            r += r & -r
    found, used = [], set()
    best_ends = [(-s, m) for m, s in enumerate(score)]
    heapify(best_ends)
    while best_ends:
        _, end = heappop(best_ends)
        if here[end] in used and here[end] + GRAM - 1 in used:
            continue
        at = start = end
        matched, own = 0, []
        while at >= 0 and not (here[at] in used and here[at] + GRAM - 1 in used):
            own.append(here[at])
            matched += GRAM if at == end else min(GRAM, here[start] - here[at])
            if here[start] - here[at] > GRAM:
                matched += _equal_in_gap(here[start] - here[at] - GRAM, equal[at] >> NEAR, equal[start] & (1 << NEAR) - 1)
            start, at = at, previous[at]
        # A chain that better ones have cut short waits for its new turn.
        if at >= 0 and best_ends and score[at] - score[end] > best_ends[0][0]:
            heappush(best_ends, (score[at] - score[end], end))
            continue
        used.update(p + k for p in own for k in range(GRAM))
        # Where a better chain has cut this one short, the words before it are taken.
        before, after = equal[start] & (1 << NEAR) - 1 if at < 0 else 0, equal[end] >> NEAR
        back, on = REACH[before], REACH[after]
        matched += (before & (1 << back) - 1).bit_count() + (after & (1 << on) - 1).bit_count()
        found.append((here[start] - back, here[end] + GRAM + on, there[start] - back, there[end] + GRAM + on, matched))
    return found


def spelled_out(places: np.ndarray, sources: np.ndarray, there: np.ndarray, equal: np.ndarray, is_run: np.ndarray) -> tuple[np.ndarray, ...]:
    """The matches (place, source, place there, equal neighbours) with those of runs turned into matches of GRAM words, end to end."""
    matches = np.stack([places.astype(np.int64), sources, there, equal_neighbours(equal)])
    if not is_run.any():
        return tuple(matches)
    p, source, q, near = matches[:, is_run]
    order = np.lexsort((p, q - p, source))
    p, source, shift, near = p[order], source[order], (q - p)[order], near[order]
    # Overlapping runs at the same distance are one stretch.
    cuts = np.flatnonzero((np.diff(source) != 0) | (np.diff(shift) != 0) | (np.diff(p) > RUN)) + 1
    firsts, lasts = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(p)]]) - 1
    steps = [np.append(np.arange(s, e, GRAM), e) for s, e in zip(p[firsts], p[lasts] + RUN - GRAM, strict=True)]
    sizes, spelled = [len(s) for s in steps], np.concatenate(steps)
    # Only the ends of a stretch have neighbours outside it.
    outside, ends = np.zeros(len(spelled), dtype=np.int64), np.cumsum(sizes)
    outside[ends - sizes] = near[firsts] & (1 << NEAR) - 1
    outside[ends - 1] = near[lasts] >> NEAR << NEAR
    stretches = np.stack([spelled, np.repeat(source[firsts], sizes), spelled + np.repeat(shift[firsts], sizes), outside])
    return tuple(np.concatenate([matches[:, ~is_run], stretches], axis=1))


def _equal_words(places: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """How many words before each place lie in a match or are an equal neighbour of one, each counted once."""
    same = np.zeros(places.max() + GRAM + NEAR, dtype=bool)
    for k in range(GRAM):
        same[places + k] = True
    for k in range(NEAR):
        same[places[equal >> k & 1 > 0] - 1 - k] = True
        same[places[equal >> NEAR + k & 1 > 0] + GRAM + k] = True
    return np.concatenate([[0], np.cumsum(same)])


def _without_fragments(parts: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The chains (start, end, source, its start, its end, matched words) by start, without short ones inside a longer one that has no gap."""
    whole = np.zeros(max((p[1] for p in parts), default=0), dtype=bool)
    kept = []
    for part in sorted(parts, key=lambda p: p[0] - p[1]):
        start, end = part[:2]
        if end - start >= LEAST_WORDS or not whole[start:end].all():
            kept.append(part)
            if part[5] == end - start:
                whole[start:end] = True
    return sorted(kept)


def passages(places: np.ndarray, sources: np.ndarray, there: np.ndarray, equal: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """(passage start, passage end, source, its start, its end, matched words) per chain in the repeated passages of a document."""
    parts = []
    ascending = np.argsort(places, kind="stable")
    places, sources, there, equal = places[ascending], sources[ascending], there[ascending], equal[ascending]
    order = np.lexsort((-there, places, sources))
    cuts = np.flatnonzero(np.diff(sources[order])) + 1
    for own in np.split(order, cuts):
        parts += [(*c[:2], int(sources[own[0]]), *c[2:]) for c in chains(places[own].tolist(), there[own].tolist(), equal[own].tolist())]
    matched, words = np.unique(places), _equal_words(places, equal)
    found, group, end = [], [], -1
    for part in [*_without_fragments(parts), None]:
        if group and (part is None or part[0] > end + JOIN_WORDS):
            start = group[0][0]
            if end - start >= LEAST_WORDS and words[end] - words[start] >= LEAST_MATCHED * (end - start):
                found += [(start, end, *g[2:]) for g in group]
            elif end - start >= LEAST_WORDS:
                # Scattered matches around a passage do not hide it: stretches without a gap stand alone.
                own = matched[slice(*np.searchsorted(matched, (start, end)))]
                for run in np.split(own, np.flatnonzero(np.diff(own) > GRAM) + 1):
                    if run[-1] + GRAM - run[0] >= LEAST_SEEDED:
                        inside = slice(*np.searchsorted(places, (run[0], run[-1] + 1)))
                        found += passages(places[inside], sources[inside], there[inside], equal[inside])
            group, end = [], -1
        if part:
            group.append(part)
            end = max(end, part[1])
    return found


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one document after another, from batches sorted by doc_id."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        ids = np.asarray(batch["doc_id"])
        start = 0
        for cut in [*(np.flatnonzero(np.diff(ids)) + 1), len(ids)]:
            if held and held[0]["doc_id"][0].as_py() != ids[start]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, cut - start))
            start = cut
    if held:
        yield pa.concat_tables(held)


def _chain_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start_word", "end_word", "source_id", "source_start", "source_end", "matched_words"]
    for table in _documents(b for b in batches if b.num_rows):
        if table.num_rows > 1:
            doc = table["doc_id"][0].as_py()
            rows = passages(*spelled_out(*(np.asarray(table[c]) for c in ("place", "source_id", "source_place", "equal", "is_run"))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*((doc, *r) for r in rows), strict=True)], names=names)


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of about 50 words or more in ``docs`` (doc_id, text) that an earlier document has too.

    Documents go by doc_id. Returns a row per passage and source: doc_id, start_word,
    end_word (exclusive), source_id, source_start, source_end and matched_words. A
    passage whose parts first occur in several documents has a row for each. It may have
    about one changed word in ten; where words near its ends are changed, it may end there. NULL and short texts share nothing, and rows
    without doc_id are not compared. Rows under one doc_id count as one document.
    """
    found = small_batches(docs).where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.explode_outer(_seeds("text")).alias("s"))
    # Dealt out by seed once: the first occurrences and the matches both come from this shuffle.
    found = found.select("doc_id", "s.*").where("seed is not null").repartition("seed")
    first = found.groupBy("seed").agg(F.min(F.struct("doc_id", "place", "near")).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    first = first.select("seed", F.col("first.doc_id").alias("source_id"), F.col("first.place").alias("source_place"), F.col("first.near").alias("source_near"))
    matches = found.join(first, "seed").where("doc_id > source_id").select("doc_id", "place", "source_id", "source_place",
                                                                       _equal_marks(F.col("near"), F.col("source_near")).alias("equal"), (F.col("seed") % 2 != 0).alias("is_run"))
    ordered = matches.repartition("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(_chain_documents, "doc_id long, start_word long, end_word long, source_id long, source_start long, source_end long, matched_words long")
