"""Finding licences in texts: by fixed phrases, and by notices that a text repeats loosely.

A notice is found where any stretch of a text a little longer than the notice holds
enough of its distinct words, in whatever order and however the lines are broken. This
is a join of sets by containment, made exact without comparing every stretch with
every notice:

* Words are ordered by the number of documents that hold them, over the whole corpus.
  A stretch that holds enough of a notice's words holds one of its rarest ones, so only
  texts with a word of that prefix are looked at (prefix filter), and there only near
  those words.
* A text with fewer words than a match needs has none (length filter).
* Around those words a notice's words are looked up from the rarest on. Once more are
  missing than a match may lack, the others no longer matter (positional filter).

The notices are few and bounded, so they go to every task and texts stay where they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.llm.sizes import small_batches
from tableload.llm.wordhash import text_pieces

#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Standard notices that authors put into licensed works, by label.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
           "to deal in the Software without restriction",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by-nc": "Licensed under CC BY-NC",
    "cc-by-sa": "Licensed under CC BY-SA",
}

#: Of a notice's distinct words, this share must occur together.
LEAST_SHARE = 0.9

FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("places", T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType())]))),
                      T.StructField("notices", T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType()), T.StructField("share", T.DoubleType())])))])

#: Words are runs of digits, letters and bytes beyond ASCII; A-Z count as a-z, all else separates.
_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


@dataclass(frozen=True)
class Notice:
    """A notice's distinct words, the rarest first, and how they may lie in a text."""

    label: str
    rank: Mapping[bytes, int]
    needed: int
    width: int

    @classmethod
    def of(cls, label: str, text: str, holders: Mapping[bytes, int], share: float) -> Notice:
        words = words_of(text.encode())
        ordered = sorted(set(words), key=lambda w: (holders.get(w, 0), w))
        # An integer number of words: 0.9 of 10 words are 9, whatever the last bit of the product.
        return cls(label, {w: k for k, w in enumerate(ordered)}, max(1, -int(-(share * len(ordered) - 1e-9) // 1)), len(words) + len(words) // 4)

    @property
    def prefix(self) -> list[bytes]:
        """The rarest words, of which every match holds one."""
        return [w for w, k in self.rank.items() if k <= len(self.rank) - self.needed]

    def _may_match(self, present: set[bytes]) -> bool:
        spare = len(self.rank) - self.needed
        for word in self.rank:
            if word not in present:
                spare -= 1
                if spare < 0:
                    return False
        return True

    def best_match(self, words: list[bytes]) -> tuple[int, float] | None:
        """(first word, share of the notice's words) of the fullest stretch of ``width`` words, if it is full enough."""
        if len(words) < self.needed:
            return None
        prefix = set(self.prefix)
        near, best = [], (0, 0)
        for k, word in enumerate(words):
            if word in prefix:
                low, high = max(0, k - self.width + 1), min(len(words), k + self.width)
                if near and low <= near[-1][1]:
                    near[-1][1] = high
                else:
                    near.append([low, high])
        for low, high in near:
            if not self._may_match(set(words[low:high])):
                continue
            held: Counter[int] = Counter()
            places: list[tuple[int, int]] = []
            start = 0
            for k in range(low, high):
                r = self.rank.get(words[k])
                if r is None:
                    continue
                places.append((k, r))
                held[r] += 1
                while places[start][0] <= k - self.width:
                    old = places[start][1]
                    held[old] -= 1
                    if not held[old]:
                        del held[old]
                    start += 1
                if len(held) > best[0]:
                    best = (len(held), places[start][0])
        return (best[1], best[0] / len(self.rank)) if best[0] >= self.needed else None


def _phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[dict]:
    found = []
    for phrase, label in phrases:
        at = -1
        for _ in range(words.count(phrase[0])):
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                found.append({"label": label, "word": at})
    return sorted(found, key=lambda p: (p["word"], p["label"]))


def word_holders(docs: DataFrame, words: Iterable[bytes], text: str = "text") -> dict[bytes, int]:
    """How many rows of ``docs`` hold each of ``words``, over all rows and whole texts."""
    wanted = frozenset(words)

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(wanted.intersection(words_of(t))) for _, part in text_pieces(texts) for t in part], pa.list_(pa.binary()))

    counts = small_batches(docs).select(F.explode(held(text)).alias("word")).groupBy("word").count()
    return {bytes(r["word"]): r["count"] for r in counts.collect()}  # a row per word of the notices


def license_finder(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                   share: float = LEAST_SHARE) -> Column:
    """A struct per text: n_words, places (label and first word of every phrase), notices (label, first word and share of each notice's best match).

    ``docs`` are the texts that the column will be used on; their word counts decide
    where to look, never what is found. NULL and empty texts have no words and no
    licences; repeated rows are each treated alike.
    """
    holders = word_holders(docs, {w for n in notices.values() for w in words_of(n.encode())}, text)
    known = [Notice.of(label, n, holders, share) for label, n in notices.items()]
    rare = frozenset(w for n in known for w in n.prefix)
    cut = [(words_of(p.encode()), label) for p, label in phrases.items()]
    kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                      ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())])))])

    def scan(own: bytes) -> dict:
        words = words_of(own)
        near = [] if rare.isdisjoint(words) else [(n.label, n.best_match(words)) for n in known]
        return {"n_words": len(words), "places": _phrase_places(words, cut),
                "notices": [{"label": label, "word": m[0], "share": m[1]} for label, m in near if m]}

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t) for _, part in text_pieces(texts) for t in part], kind)

    return found(text)
