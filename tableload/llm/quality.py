"""A quality classifier for texts: a factorisation machine over hashed features.

Every text becomes a sparse vector: its hashed words weighted by frequency, one
mark per structure statistic (shares of letters, digits, symbols and line breaks,
repetition, word length) and one for the length its metadata declares. The machine
adds a bias, a weight per feature and the inner product of a short vector for every
pair of features. The pair sum takes linear time, because the sum over pairs of
<v_i, v_j> x_i x_j is half of |sum v_i x_i|^2 - sum |v_i x_i|^2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.llm.sizes import small_batches
from tableload.llm.wordhash import text_pieces, word_hashes

WORD_BUCKETS = 1 << 16
BINS = 16
#: Upper case, lower case, digits, line breaks, other white space, sentence marks, other symbols; the rest is not ASCII.
BYTE_CLASS = np.full(256, 7, dtype=np.uint8)
for _number, _members in enumerate((range(65, 91), range(97, 123), range(48, 58), (10, 13), (0, 9, 11, 12, 32), b".,;:'\"()-?", ())):
    BYTE_CLASS[list(_members)] = _number
BYTE_CLASS[np.flatnonzero((BYTE_CLASS == 7) & (np.arange(256) < 128))] = 6
STATISTICS = 12
WIDTH = WORD_BUCKETS + (STATISTICS + 1) * BINS


def _bins(share: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 on a scale that is finer towards 0."""
    return np.minimum(np.log2(share * 4096 + 1), BINS - 1).astype(np.int64)


def features(texts: list[bytes], declared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature numbers, values, offsets): text i has the entries offsets[i]:offsets[i + 1].

    ``declared`` is the length in the metadata, negative where there is none.
    """
    hashes, at = word_hashes(texts)
    index, value, offsets = [], [], [0]
    for i, text in enumerate(texts):
        words, counts = np.unique(hashes[at[i] : at[i + 1]], return_counts=True)
        n, size = max(1, at[i + 1] - at[i]), max(1, len(text))
        classes = np.bincount(BYTE_CLASS[np.frombuffer(text, dtype=np.uint8)], minlength=8) / size
        lines = text.split(b"\n")
        shares = [*classes, len(words) / n, counts.max(initial=0) / n, len(set(lines)) / len(lines), min(1.0, size / n / 64)]
        lengths = int(min(np.log2(max(declared[i], 0) + 2), BINS - 1)) if declared[i] >= 0 else 0
        marks = WORD_BUCKETS + np.append(_bins(np.array(shares)), lengths) + np.arange(STATISTICS + 1) * BINS
        weight = np.sqrt(counts)
        index += [(words % np.uint64(WORD_BUCKETS)).astype(np.int64), marks]
        value += [weight / max(1e-9, np.linalg.norm(weight)), np.full(STATISTICS + 1, 0.5)]
        offsets.append(offsets[-1] + len(words) + STATISTICS + 1)
    return np.concatenate([*index, np.zeros(0, np.int64)]), np.concatenate([*value, np.zeros(0)]), np.array(offsets)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, index: np.ndarray, value: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if len(offsets) < 2:
            return np.zeros(0)
        scaled = self.factors[index] * value[:, None]
        starts = offsets[:-1]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1)
        raw = self.bias + np.add.reduceat(self.weights[index] * value, starts) + pairs
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(index: np.ndarray, value: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rank: int = 8, epochs: int = 12, rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Minimise the logistic loss by AdaGrad steps over small batches; the same input gives the same model."""
    rng = np.random.default_rng(7)
    weights, factors = np.zeros(WIDTH), rng.normal(0, 0.02, (WIDTH, rank))
    seen_w, seen_f = np.full(WIDTH, 1e-3), np.full((WIDTH, rank), 1e-3)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            if not len(rows):
                continue
            sizes = offsets[rows + 1] - offsets[rows]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            entries = np.repeat(offsets[rows] - starts[:-1], sizes) + np.arange(starts[-1])
            i, x, owner = index[entries], value[entries], np.repeat(np.arange(len(rows)), sizes)
            model = FactorisationMachine(bias, weights, factors)
            miss = (model.probabilities(i, x, starts) - labels[rows])[owner]
            scaled = factors[i] * x[:, None]
            sums = np.add.reduceat(scaled, starts[:-1])[owner]
            used, where = np.unique(i, return_inverse=True)
            slope_w = np.bincount(where, miss * x, len(used)) + decay * weights[used]
            slopes = (miss * x)[:, None] * (sums - scaled)
            slope_f = np.stack([np.bincount(where, slopes[:, k], len(used)) for k in range(rank)], axis=1) + decay * factors[used]
            seen_w[used] += slope_w**2
            seen_f[used] += slope_f**2
            weights[used] -= rate * slope_w / np.sqrt(seen_w[used])
            factors[used] -= rate / 2 * slope_f / np.sqrt(seen_f[used])
    return FactorisationMachine(bias, weights.astype(np.float32), factors.astype(np.float32))


def _declared(lengths: pa.Array) -> np.ndarray:
    return np.asarray(lengths.cast(pa.int64()).fill_null(-1))


def _declared_length(docs: DataFrame) -> Column:
    return F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> FactorisationMachine:
    """Fit a model to at most ``sample_rows`` documents that ``labels`` (doc_id, quality) marks 0 or 1.

    The sample is the same for the same labels, whatever their order. Rows with a
    NULL are left out, a document labelled twice counts as its lower label. Without
    labelled documents every text scores 0.5.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    known = small_batches(docs).select("doc_id", "text", _declared_length(docs).alias("declared"))
    rows = known.join(F.broadcast(sample), "doc_id").select("doc_id", "quality", _feature_rows("text", "declared").alias("f"))
    found = rows.select("doc_id", "quality", "f.*").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    if not found.num_rows:
        return FactorisationMachine(0.0, np.zeros(WIDTH, np.float32), np.zeros((WIDTH, 1), np.float32))
    index = found["index"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in index])])
    return fit(np.asarray(index.flatten()).astype(np.int64), np.asarray(found["value"].combine_chunks().flatten(), dtype=float), offsets, np.asarray(found["quality"], dtype=float))


@F.arrow_udf(T.StructType([T.StructField("index", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.FloatType()))]))
def _feature_rows(texts: pa.Array, declared: pa.Array) -> pa.Array:
    lengths = _declared(declared)
    found = [features(part, lengths[at : at + len(part)]) for at, part in text_pieces(texts)]
    sizes = np.concatenate([[0], *(np.diff(x[2]) for x in found)]).cumsum()
    lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0), *(x[k] for x in found)]).astype(kind))) for k, kind in ((0, np.int32), (1, np.float32))]
    return pa.StructArray.from_arrays(lists, names=["index", "value"])


def score_quality(docs: DataFrame, model: FactorisationMachine, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: how likely each whole text is of good quality, from 0 to 1.

    Only the columns ``text`` and ``n_chars`` are read. NULL and empty texts get the
    score of a text without words. No row is dropped; a column ``name`` is replaced.
    """

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array, declared: pa.Array) -> pa.Array:
        lengths = _declared(declared)
        scores = (model.probabilities(*features(part, lengths[at : at + len(part)])) for at, part in text_pieces(texts))
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return small_batches(docs).withColumn(name, score(F.col("text"), _declared_length(docs)))
