"""Cutting texts in three for fill-in-the-middle training, and putting them together again.

Cuts are drawn in lines or characters, while texts are stored as UTF-8 bytes. Most
characters take one byte, so an index holds the others alone: where each begins, and
how many bytes it and those before it take beyond one. A binary search in that index
turns a cut in characters into one in bytes and back; a stretch of plain ASCII needs no
entry, whatever its length. One index serves all texts of a batch, as they lie in one
buffer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Marks before the prefix, the suffix and the middle of a text.
MARKS = ("<P>", "<S>", "<M>")

PARTS = T.StructType([T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
                      T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])


class CharIndex:
    """Converts between character and byte positions of UTF-8 ``data``, knowing its multibyte characters only."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.char = self.at - self.excess[:-1]

    def chars(self, byte: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte position."""
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def bytes(self, char: np.ndarray) -> np.ndarray:
        """Where each character begins."""
        return char + self.excess[np.searchsorted(self.char, char)]


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text i lies at offsets[i]:offsets[i + 1], NULL as empty."""
    whole = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = whole.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8)[: offsets[-1]] if data else np.zeros(0, np.uint8), offsets


def line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ends, firsts): text i has the line ends ends[firsts[i]:firsts[i + 1]]; a last line needs no line break."""
    breaks = np.flatnonzero(data == 10) + 1
    last = offsets[1:][np.diff(offsets) > 0]
    ends = np.union1d(breaks, last)
    return ends, np.searchsorted(ends, offsets, side="right")


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """(bytes, starts, cuts, later cuts, ends, units, prefix characters, middle characters) per text.

    The cuts lie after ``first`` and ``second`` modulo the number of units plus one, the smaller first.
    """
    data, offsets = _buffer(texts)
    index = CharIndex(data)
    starts, ends = offsets[:-1], offsets[1:]
    if unit == "line":
        stops, firsts = line_ends(data, offsets)
        units = np.diff(firsts)
        places = lambda n: np.where(n > 0, np.concatenate([stops, [0]])[np.where(n > 0, firsts[:-1] + n - 1, 0)], starts)
    else:
        before = index.chars(offsets)
        units = np.diff(before)
        places = lambda n: index.bytes(before[:-1] + n)
    a, b = first % (units + 1), second % (units + 1)
    low, high = places(np.minimum(a, b)), places(np.maximum(a, b))
    chars = [index.chars(p) for p in (starts, low, high)]
    return data, starts, low, high, ends, units, chars[1] - chars[0], chars[2] - chars[1]


def fill_in_middle(doc_id: Column | str, text: Column | str, unit: str = "line", seed: int = 7, percent: int = 100,
                   suffix_first: int = 50, marks: tuple[str, str, str] = MARKS) -> Column:
    """A struct per text: n_units, form, prefix_chars, middle_chars and output.

    A text is cut after two random numbers of units (``line`` or ``char``), drawn from
    a hash of ``seed`` and its id alone, so a repeated run and a repeated row give the
    same cuts. Of the texts, ``percent`` in 100 are rearranged: of these, ``suffix_first``
    in 100 have form 'spm' (suffix, prefix, middle), others 'psm' (prefix, suffix, middle),
    each part after its mark. The rest have form 'plain' and stay as they are, as do texts
    that are empty or hold a mark; their numbers of characters are NULL. A NULL text counts
    as empty and a NULL id as an empty one.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"texts are cut by line or char, not {unit!r}")
    text = F.col(text) if isinstance(text, str) else text
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    as_is = F.coalesce(text == "", F.lit(True)) | (drawn[2] % 100 >= percent)
    for mark in marks:
        as_is = as_is | F.contains(text, F.lit(mark))
    form = F.when(as_is, "plain").when(drawn[3] % 100 < suffix_first, "spm").otherwise("psm")
    p, s, m = (mark.encode() for mark in marks)

    @F.arrow_udf(PARTS)
    def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
        data, starts, low, high, ends, units, prefix, middle = cut_texts(texts, np.asarray(first), np.asarray(second), unit)
        whole, out = memoryview(data), []
        for kind, a, b, c, d in zip(forms.to_pylist(), starts.tolist(), low.tolist(), high.tolist(), ends.tolist(), strict=True):
            if kind == "psm":
                out.append(b"".join([p, whole[a:b], s, whole[c:d], m, whole[b:c]]))
            elif kind == "spm":
                out.append(b"".join([s, whole[c:d], p, whole[a:b], m, whole[b:c]]))
            else:
                out.append(bytes(whole[a:d]))
        plain = np.asarray(forms.to_numpy(zero_copy_only=False) == "plain", dtype=bool)
        columns = [pa.array(units, pa.int64()), forms, pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain),
                   pa.array(out, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, names=PARTS.names)

    return rearranged(text, drawn[0], drawn[1], form)


def restored(output: Column | str, form: Column | str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was rearranged into ``output``; NULL for NULL."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # A rearranged output holds every mark once.
    after = {mark: F.split_part(output, F.lit(mark), F.lit(2)) for mark in marks}
    part = lambda mark, end: F.split_part(after[mark], F.lit(end), F.lit(1))
    p, s, m = marks
    return (F.when(form == "psm", F.concat(part(p, s), after[m], part(s, m)))
            .when(form == "spm", F.concat(part(p, m), after[m], part(s, p))).otherwise(output))
