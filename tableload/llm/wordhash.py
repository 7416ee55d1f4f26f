"""Hashing the words of many texts at once with numpy.

Words are runs of bytes other than ASCII white space, after A-Z became a-z; the
rest of Unicode is left as it is. Each word gets a 64-bit polynomial hash, read
off running sums over the bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
PIECE_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, PIECE_BYTES + 1)
        with np.errstate(over="ignore"):
            steps = np.full(size, BASE)
            steps[0] = 1
            _powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = BASE_INVERSE
            _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def text_pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first, texts) for consecutive texts of about ``size`` bytes together, NULL as empty.

    A longer text stands alone. Only one piece at a time is copied out of the array.
    """
    binary = texts.cast(pa.binary())
    ends = np.cumsum(np.asarray(pc.binary_length(binary).fill_null(0), dtype=np.int64))
    start = 0
    while start < len(binary):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, [t or b"" for t in binary.slice(start, end - start).to_pylist()]
        start = end


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, offsets): text i has the words offsets[i]:offsets[i + 1]."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[: len(data)], dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, by its first word."""
    powers, inverses = _power_tables(len(words) + 1)
    last = max(0, len(words) - width + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)], dtype=np.uint64)])
    return mix((sums[width : width + last] - sums[:last]) * inverses[:last] + np.uint64(width))


def shingle_positions(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): text i has the hashes of its runs of ``width`` words, in order, at offsets[i]:offsets[i + 1]."""
    words, at = word_hashes(texts)
    spans = _runs(words, width)
    own = [spans[s : max(s, e - width + 1)] for s, e in zip(at[:-1], at[1:], strict=True)]
    return np.concatenate([*own, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(o) for o in own], dtype=np.int64)])


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle hashes, offsets, sequence hashes).

    Text i has the distinct hashes of its ``width``-word shingles, ascending, at
    offsets[i]:offsets[i + 1]. A text with fewer words has one for its whole
    sequence, and one without words has none. A shingle's hash covers its number
    of words. sequence[i] stands for the whole word sequence.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    sets, sequence = [], np.zeros(len(texts), dtype=np.uint64)
    if len(words):
        powers, inverses = _power_tables(len(words) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)], dtype=np.uint64)])
        whole = mix((sums[at[1:]] - sums[at[:-1]]) * inverses[at[:-1]] + counts.astype(np.uint64))
        spans = _runs(words, width)
        sequence = np.where(counts > 0, whole, np.uint64(0))
    for i, n in enumerate(counts):
        if n >= width:
            sets.append(np.unique(spans[at[i] : at[i + 1] - width + 1]))
        else:
            sets.append(sequence[i : i + 1] if n else sequence[:0])
    sizes = [len(s) for s in sets]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), sequence
