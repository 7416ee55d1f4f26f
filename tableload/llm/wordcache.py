"""Encoding long texts through a table of words already encoded.

Where a tokenizer never joins characters across a gap between words, a text's ids
are its words' ids in a row. Most words of a corpus are repeats, so each worker
keeps the ids of the words it has met and calls the tokenizer for new ones only.
"""

from __future__ import annotations

from collections.abc import Callable

#: Words kept per worker, about 120 MB. Common words come early, so a full table stays as it is.
WORDS_KEPT = 600_000


class WordCache:
    """Maps words to their ids, held as little-endian 32-bit integers."""

    def __init__(self, encode: Callable[[list], list[bytes]], kept: int = WORDS_KEPT):
        self.encode, self.kept, self.known = encode, kept, {}

    def ids(self, texts: list[list]) -> list[bytes]:
        """The ids of each text, given as its words."""
        # In a fixed order, so that a repeated task makes the same calls.
        new = [w for w in dict.fromkeys(w for words in texts for w in words) if w not in self.known]
        learnt = dict(zip(new, self.encode(new), strict=True))
        if len(self.known) < self.kept:
            self.known.update(learnt)
            return [b"".join(map(self.known.__getitem__, words)) for words in texts]
        return [b"".join([learnt[w] if w in learnt else self.known[w] for w in words]) for words in texts]
