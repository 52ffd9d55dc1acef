"""Byte-level BPE with sentencepiece: a model is written from a rank vocabulary, then encodes and decodes."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import in_arrow

#: What may not merge across: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Each byte stands for one character of its own that no normaliser or splitter touches.
BYTE_CHARS = {byte: chr(0x4E00 + byte) for byte in range(256)}

#: Distinct pre-tokens remembered by a task.
REMEMBERED = 400_000


def read_ranks(vocabulary: str) -> dict[bytes, int]:
    """A rank file's text: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def model_from_ranks(ranks: dict[bytes, int]) -> tuple[bytes, list[int]]:
    """A serialised sentencepiece BPE model, and the rank of each of its pieces.

    A piece is its token's bytes as characters, scored by its negative rank, so the merges of lowest
    rank come first. Text is taken as it is: no prefix, no normalisation, no white-space handling.
    """
    tokens = sorted(ranks, key=ranks.get)
    pieces = [_field(1, _field(1, token.decode("latin-1").translate(BYTE_CHARS).encode()) + _field(2, -float(ranks[token])) + _field(3, 1))
              for token in tokens]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1) + _field(24, 0) + _field(40, len(tokens)))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join([*pieces, unknown, trainer, normaliser]), [ranks[token] for token in tokens]


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        model, self.piece_ranks = model_from_ranks(ranks)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.remembered: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode_part(self, part: str) -> tuple[int, ...]:
        data = part.encode()
        if data in self.ranks:  # a token as a whole, also one that no merges lead to
            return (self.ranks[data],)
        return tuple([self.piece_ranks[piece] for piece in self.model.encode(data.decode("latin-1").translate(BYTE_CHARS))])

    def encode(self, text: str) -> list[int]:
        parts = self.split(text)
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        for part in set(parts):
            if part not in self.remembered:
                self.remembered[part] = self.encode_part(part)
        return list(chain.from_iterable(map(self.remembered.__getitem__, parts)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> ByteBpe:
    return ByteBpe(read_ranks(vocabulary))


def encode_documents(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Add `ids` (array of int), `n_tokens`, `ids_sha256` (of the decimal ids joined by commas) and `decoded_sha256`.

    `vocabulary_path` is a rank file on the submitting machine; it travels with the tasks. A null text
    is empty, and has no ids. All other columns stay; one named like a result is replaced.
    """
    with open(vocabulary_path) as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {"ids": "array<int>", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    docs = docs.drop(*[name for name in added if name != text_col])
    source = docs.withColumn("__text", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    if text_col in added:
        source = source.drop(text_col)
    fields = [f"`{name}` {kind}" for name, kind in source.dtypes[:-1]] + [f"{name} {kind}" for name, kind in added.items()]
    return in_arrow(source, partial(_encode, vocabulary=vocabulary), ", ".join(fields))


def _encode(batches, vocabulary):
    coder = _coder(vocabulary.value)
    for whole in batches:
        for lo in range(0, whole.num_rows, 500):
            batch = whole.slice(lo, 500)
            out = []
            for text in batch.column("__text"):
                ids = coder.encode(text.as_py())
                out.append((ids, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256(coder.decode(ids)).hexdigest()))
            added = [pa.array(values, kind) for values, kind in
                     zip(zip(*out), (pa.list_(pa.int32()), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added],
                                             [*batch.schema.names[:-1], "ids", "n_tokens", "ids_sha256", "decoded_sha256"])
