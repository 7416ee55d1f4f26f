"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read as the protocol buffer it is, and its normaliser, the marker
for spaces, its pieces with their scores and its byte fallback are rebuilt as a
tokenizers pipeline, for unigram and for BPE models. Every text is encoded by both
that pipeline and the SentencePiece library, and each result says whether the two
agree; where they don't, the ids are SentencePiece's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, normalizers

from tableload.llm.wordhash import text_pieces

SPACE = "▁"
#: Piece types and model types as the file format numbers them.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2
LISTS_AT_ONCE = 64
#: Bytes of text encoded at once; both libraries take many times the memory of their input.
ENCODED_AT_ONCE = 1 << 16


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a protocol-buffer message; fixed-width values as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            at += size
            yield key >> 3, data[at - size : at]


@dataclass
class PieceModel:
    """What a SentencePiece model file says about encoding."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append((piece[1].decode(), float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]), piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                spec = dict(_fields(value))
                model.charsmap, model.dummy_prefix, model.squeeze_spaces = spec.get(2, b""), bool(spec.get(3, 1)), bool(spec.get(4, 1))
        return model

    def normalizer(self) -> normalizers.Normalizer:
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])

    def tokenizer(self) -> Tokenizer:
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.kind == UNIGRAM:
            lowest = min(s for _, s, _ in self.pieces)
            # Control pieces never match a text.
            scores = [(p, s if k in (NORMAL, USER_DEFINED) else lowest - 100) for p, s, k in self.pieces]
            built = Tokenizer(models.Unigram(scores, unk_id=unknown, byte_fallback=self.byte_fallback))
        elif self.kind == BPE:
            ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            usable = {p for p, _, k in self.pieces if k in (NORMAL, USER_DEFINED)}
            merges = []
            for piece, _, _ in sorted((p for p in self.pieces if p[0] in usable), key=lambda p: -p[1]):
                splits = [(piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in usable and piece[k:] in usable]
                merges += sorted(splits, key=lambda s: (ids[s[0]], ids[s[1]]))
            built = Tokenizer(models.BPE(ids, merges, unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback))
        else:
            raise ValueError(f"model type {self.kind} is neither unigram nor BPE")
        built.normalizer = self.normalizer()
        return built


def _spelling(piece: str, kind: int) -> bytes | None:
    """The bytes a piece stands for: none for control pieces, NULL for the unknown one."""
    if kind in (NORMAL, USER_DEFINED):
        return piece.replace(SPACE, " ").encode()
    if kind == BYTE:
        return bytes([int(piece[3:5], 16)])
    return None if kind == UNKNOWN else b""


class PieceCodec:
    """Encodes and decodes whole texts with one model file."""

    def __init__(self, data: bytes):
        model = PieceModel.parse(data)
        self.tokenizer = model.tokenizer()
        self.original = SentencePieceProcessor(model_proto=data)
        self.prefixed = model.dummy_prefix
        self.spelled = [_spelling(p, k) for p, _, k in model.pieces]

    def encode(self, texts: list[str]) -> list[tuple[list[int], bool]]:
        """The ids of each text, and whether the rebuilt tokenizer gives the same."""
        ours = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [(ids, own.ids == ids) for own, ids in zip(ours, self.original.encode(texts, num_threads=1), strict=True)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        texts = []
        for own in ids:
            try:
                text = b"".join(map(self.spelled.__getitem__, own)).decode()
                texts.append(text[1:] if self.prefixed and text[:1] == " " else text)
            except (UnicodeDecodeError, TypeError):  # broken byte pieces, or the unknown piece
                texts.append(self.original.decode(own))
        return texts


_codecs: dict[str, PieceCodec] = {}


def _codec(name: str) -> PieceCodec:
    """One codec per worker and model, read from the copy of the file that Spark sends to every executor."""
    if name not in _codecs:
        with open(SparkFiles.get(name), "rb") as file:
            _codecs[name] = PieceCodec(file.read())
    return _codecs[name]


ENCODED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("agrees", T.BooleanType()), T.StructField("round_trip", T.BooleanType())])


def encode_pieces(text: Column | str, model: str) -> Column:
    """A struct per whole text: its piece ``ids``, without special pieces, whether both libraries gave them
    (``agrees``), and whether they decode to the same text (``round_trip``).

    NULL and empty texts have no ids and agree. ``model`` is the name of a model file given to
    ``SparkContext.addFile``.
    """

    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        codec, ids, agrees, restored = _codec(model), [np.zeros(0, np.int32)], [], []
        for _, part in text_pieces(texts, ENCODED_AT_ONCE):
            plain = [t.decode() for t in part]
            found = codec.encode(plain)
            restored += [a == b for a, b in zip(codec.decode([own for own, _ in found]), plain, strict=True)]
            ids += [np.array(own, dtype=np.int32) for own, _ in found]
            agrees += [same for _, same in found]
        ends = np.cumsum([len(i) for i in ids], dtype=np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays([lists, pa.array(agrees, pa.bool_()), pa.array(restored, pa.bool_())], names=ENCODED.names)

    return encode(text)


def decode_pieces(ids: Column | str, model: str) -> Column:
    """The text that each array of piece ids stands for; empty for NULL and for no ids."""

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        codec, texts = _codec(model), []
        for at in range(0, len(lists), LISTS_AT_ONCE):
            texts += codec.decode([i or [] for i in lists.slice(at, LISTS_AT_ONCE).to_pylist()])
        return pa.array(texts, pa.string())

    return decode(ids)
