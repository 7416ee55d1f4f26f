"""Token ids of a corpus in bit-packed files that allow random access.

A shard file holds ids in order, each in the fewest bits that fit the vocabulary:

* 16 bytes: ``TOKENIDS``, bits per id and number of header bytes (two uint32);
* blocks of ``BLOCK`` ids; bit b of id i is bit ``i * bits + b`` of its block,
  least significant first. Only the last block is shorter;
* the documents: ids (int64), a byte each that is 1 for a NULL id, and how many
  token ids each has (int64);
* the byte offset of every block (int64);
* 24 bytes: numbers of documents, token ids and blocks (three int64).

All numbers are little-endian. The folder also has a Parquet table ``manifest``
with one row per shard, in document order.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableload.llm.sizes import small_batches
from tableload.llm.wordcache import WordCache

BLOCK = 1 << 16
MAGIC = b"TOKENIDS"
ROWS_AT_ONCE = 256


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, least significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits)) & 1, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=count).astype("<u4")
    found = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return (found.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Token ids of whole texts by a tokenizer file, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        spec = json.loads(self.tokenizer.to_str())
        self.added = [t["content"].lower().encode() for t in spec["added_tokens"]]
        steps = (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"]])
        lowers = any(s and s["type"] == "Lowercase" for s in steps)
        first = ((spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        # White space is dropped and letters form runs of their own: no id depends on another word.
        apart = first.get("behavior") == "Removed" and first.get("invert") and r"[\p{L}]+" in first["pattern"].get("Regex", "")
        self.words = WordCache(self._encode_words) if lowers and apart else None

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words without white space; a plain word and the marks after it are encoded apart."""
        parts = []
        for word in words:
            stem = word.rstrip(b".,;:!?")
            parts.append((stem, word[len(stem) :]) if stem.isalnum() else (word, b""))
        new = {p for pair in parts for p in pair if p}
        plain = [p for p in new if p.isalpha()]
        ids = {p: _packed([t.id for t in self.tokenizer.model.tokenize(p.decode())]) for p in plain}
        other = [p for p in new if p not in ids]
        found = self.tokenizer.encode_batch_fast([p.decode() for p in other], add_special_tokens=False)
        ids.update(zip(other, (_packed(e.ids) for e in found), strict=True))
        ids[b""] = b""
        return [ids[a] + ids[b] for a, b in parts]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        lowered = [t.lower() for t in texts]
        by_word = [bool(self.words) and not any(a in t for a in self.added) for t in lowered]
        found = iter(self.words.ids([t.split() for t, w in zip(lowered, by_word, strict=True) if w]) if self.words else [])
        return [next(found) if w else _packed(self.tokenizer.encode(t.decode(), add_special_tokens=False).ids) for t, w in zip(texts, by_word, strict=True)]


_encoders: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker and file, kept between tasks with the words it has met."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = folder.partition(":")
    return fs.FileSystem.from_uri(f"file://{rest if colon else scheme}" if not colon or scheme == "file" and not rest.startswith("//") else folder)


class ShardWriter:
    def __init__(self, out: pa.NativeFile, bits: int):
        self.out, self.bits = out, bits
        self.waiting, self.held, self.n_ids = [], 0, 0
        self.docs, self.sizes, self.blocks = [], [], []
        out.write(MAGIC + np.array([bits, 16], dtype="<u4").tobytes())

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        self.n_ids += len(ids)
        if self.held >= BLOCK:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.concatenate(self.waiting)
        whole = len(ids) if last else len(ids) - len(ids) % BLOCK
        for at in range(0, whole, BLOCK):
            self.blocks.append(self.out.tell())
            self.out.write(pack(ids[at : min(at + BLOCK, whole)], self.bits))
        self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        if self.held:
            self._write(last=True)
        self.out.write(np.array([d or 0 for d in self.docs], dtype="<i8").tobytes() + bytes(d is None for d in self.docs))
        for numbers in (self.sizes, self.blocks, [len(self.docs), self.n_ids, len(self.blocks)]):
            self.out.write(np.array(numbers, dtype="<i8").tobytes())
        self.out.close()


class ShardReader:
    """Random access to a shard file: only the index is read at first."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        n_docs, self.n_ids, n_blocks = np.frombuffer(source.read_at(24, size - 24), dtype="<i8")
        self.bits = int(np.frombuffer(source.read_at(16, 0), dtype="<u4")[2])
        index = source.read_at(int(17 * n_docs + 8 * n_blocks), int(size - 24 - 17 * n_docs - 8 * n_blocks))
        self.docs = np.frombuffer(index, dtype="<i8", count=n_docs)
        self.missing = np.frombuffer(index, dtype=bool, count=n_docs, offset=8 * n_docs)
        self.starts = np.concatenate([[0], np.cumsum(np.frombuffer(index, dtype="<i8", count=n_docs, offset=9 * n_docs))])
        self.blocks = np.frombuffer(index, dtype="<i8", count=n_blocks, offset=17 * n_docs)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The token ids from number ``start`` up to ``end``, reading only the blocks they lie in."""
        if start >= end:
            return np.zeros(0, dtype="<u4")
        first, last = start // BLOCK, (end - 1) // BLOCK
        count = min(self.n_ids, (last + 1) * BLOCK) - first * BLOCK
        data = self.source.read_at(int(-(-count * self.bits // 8)), int(self.blocks[first]))
        return unpack(data, self.bits, int(count))[start - first * BLOCK : end - first * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) into shard files under ``folder``, a new one, by ascending doc_id.

    Every document ends with ``end_id``, so a NULL or empty text has that id alone. A
    NULL doc_id comes first. Repeated doc_ids all stay, ordered by their texts' hashes.
    Other columns are ignored. ``folder`` must be reachable by all executors. A
    repeated task writes the same file again under the same name.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, where = _file_system(folder)
        files.create_dir(where)
        name = f"shard-{task.partitionId():06d}.ids"
        encoder, end = text_encoder(tokenizer), _packed([end_id])
        draft = f"{where}/{name}.{task.taskAttemptId()}"
        shard = ShardWriter(files.open_output_stream(draft), encoder.bits)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                encoded = encoder.encode([t or b"" for t in part["text"].to_pylist()])
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoded, strict=True):
                    shard.add(doc_id, np.frombuffer(ids + end, dtype="<u4"))
        shard.close()
        files.move(draft, f"{where}/{name}")
        if shard.docs:
            yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "file": [name], "n_docs": [len(shard.docs)], "n_ids": [shard.n_ids]})

    rows = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.mapInArrow(write, "shard long, file string, n_docs long, n_ids long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, tokens) of every document in the files under ``folder``.

    ``start`` counts the ids of all documents before it; ``tokens`` has its own ids as
    little-endian 32-bit integers, for ``numpy.frombuffer``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, where = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{where}/{row['file']}") as source:
                    shard = ShardReader(source)
                    for a in range(0, len(shard.docs), ROWS_AT_ONCE):
                        b = min(a + ROWS_AT_ONCE, len(shard.docs))
                        starts = shard.starts[a : b + 1]
                        ids = shard.ids(int(starts[0]), int(starts[-1]))
                        tokens = [ids[s:e].tobytes() for s, e in zip(starts[:-1] - starts[0], starts[1:] - starts[0], strict=True)]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(shard.docs[a:b], mask=shard.missing[a:b]),
                            "start": pa.array(starts[:-1] + row["first"]),
                            "tokens": pa.array(tokens, type=pa.binary()),
                        })

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard file
    shards = spark.read.parquet(f"{folder}/manifest").select("shard", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    # A given number of partitions, or Spark would put the small table of names into one task.
    return shards.repartition(max(1, shards.count()), "file").mapInArrow(read, "doc_id long, start long, tokens binary")
