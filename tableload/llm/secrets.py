"""Finding credentials in texts, and blanking them out.

Three kinds of span are strong enough to report alone: a value assigned to a
secret's name, an access key id, and a long run of hex digits. Three weaker kinds
are only parts of a credential: a name of an account (``user_id``), a random
looking word (``key_part``) and the address of a service (``endpoint``). A weak
part is reported only where the text holds its complement in the same scope: an
account's name and a secret, weak or strong. A scope is a stretch of text without a
blank line, however long, as a key file may have its account far from its key.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.llm.sizes import small_batches

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("user_id", "key_part", "endpoint")
KINDS = STRONG_KINDS + WEAK_KINDS

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
USER_ID = re.compile(r"""(?:user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.ASCII | re.IGNORECASE)
KEY_PART = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
SCHEME = frozenset(string.ascii_lowercase + string.digits + "+")
ADDRESS = re.compile(r"""://[^\s"'<>]+""", re.ASCII)
HOST_NUMBER = re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b", re.ASCII)
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _looks_random(word: str) -> bool:
    """Upper case, lower case and digits all occur: no plain word, number or path does so by chance."""
    return any(c.isdigit() for c in word) and any(c.isupper() for c in word) and any(c.islower() for c in word)


def strong_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the spans that are reported alone; per kind leftmost and not overlapping."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def endpoints(text: str) -> list[tuple[int, str, int]]:
    """The addresses of services: those with a scheme, and numeric hosts outside of them.

    A scheme is read from its end to the left, so a long word costs no more than its length.
    """
    found, end, at = [], 0, text.find("://")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in SCHEME:
            start -= 1
        while start < at and not text[start].isalpha():
            start += 1
        match = ADDRESS.match(text, at) if start < at else None
        if match:
            found.append((start, "endpoint", match.end()))
        end = match.end() if match else at + 3
        at = text.find("://", end)
    starts, hosts = [s for s, _, _ in found], []
    for m in HOST_NUMBER.finditer(text):
        before = bisect_right(starts, m.start())
        if not before or found[before - 1][2] <= m.start():
            hosts.append((m.start(), "endpoint", m.end()))
    return sorted(found + hosts)


def linked_parts(text: str, strong: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The weak parts whose complement lies in the same scope."""
    names = [(m.start(), "user_id", m.end()) for m in USER_ID.finditer(text)] if ":" in text or "=" in text else []
    who = sorted(names + [s for s in strong if s[1] == "access"])
    if not who:
        return []
    taken = sorted(strong + names)
    keys = []
    for m in KEY_PART.finditer(text):
        before = bisect_left(taken, (m.end(),))
        if _looks_random(m[0]) and not any(end > m.start() for _, _, end in taken[max(0, before - 4) : before]):
            keys.append((m.start(), "key_part", m.end()))
    what = sorted(keys + [s for s in strong if s[1] != "access"])
    borders = [m.start() for m in BLANK_LINE.finditer(text)]

    def linked(part: tuple[int, str, int], others: list[tuple[int, str, int]]) -> bool:
        scope = bisect_right(borders, part[0])
        low = borders[scope - 1] if scope else 0
        high = borders[scope] if scope < len(borders) else len(text)
        return bisect_left(others, (low,)) < bisect_left(others, (high,))

    pairs = sorted(p for p in who if linked(p, what)) + sorted(p for p in what if linked(p, who))
    ends = endpoints(text) if pairs else []
    pairs.sort()
    return [p for p in pairs if p[1] in WEAK_KINDS] + [e for e in ends if linked(e, pairs)]


def find_spans(text: str | None) -> list[dict]:
    """All spans of a text by start, then kind in the order of KINDS; offsets count code points."""
    if not text:
        return []
    strong = strong_spans(text)
    spans = strong + linked_parts(text, strong)
    return [{"kind": k, "start": s, "end": e} for s, k, e in sorted(spans, key=lambda x: (x[0], KINDS.index(x[1]), x[2]))]


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([find_spans(t.as_py()) for t in texts], type=kind)


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([blank_out(t.as_py()) for t in texts], type=pa.string())


def blank_out(text: str | None, mark: str = "[removed]") -> str | None:
    """The text with every reported span replaced by ``mark``, overlapping spans by one."""
    if not text:
        return text
    parts, at = [], 0
    for span in find_spans(text):
        if span["start"] >= at:
            parts += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def secret_spans(text: Column | str) -> Column:
    """An array of (kind, start, end) per text: empty for NULL, an empty text or one without secrets."""
    return _spans(text)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with secrets blanked out of the column ``text``.

    Every row and column stays; NULL stays NULL and a text without secrets stays
    as it is. Repeated rows are treated alike. The column ``n_chars``, where
    present, follows the new text.
    """
    out = small_batches(docs).withColumn(text, _redacted(F.col(text)))
    return out.withColumn("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
