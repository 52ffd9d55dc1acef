"""Packing of tokenised documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import in_arrow
from kestrel.llm.tokenizing import text_encoder

SCHEMA = "id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces of documents online into windows of `size` ids.

    `levels[h]` counts the open windows filled up to h. A document goes to the level where the sum of
    the squared counts ends up smallest, which keeps all levels in use, so that a fitting gap is
    usually at hand. What is longer than a window fills whole windows first.
    """

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next_sequence = size, first_sequence
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)  # by level: windows, each a list of pieces
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, ids, total, self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._close([(doc, start, ids[start:start + self.size], len(ids))])
        length = len(ids) - whole
        if not length:
            return
        level = self._best_level(length)
        window = self.open[level].pop() if level else []
        self.levels[level] -= bool(level)
        window.append((doc, whole, ids[whole:], len(ids)))
        if level + length == self.size:
            self._close(window)
        else:
            self.open[level + length].append(window)
            self.levels[level + length] += 1

    def _best_level(self, length: int) -> int:
        """The level at which placing `length` ids adds least to the sum of squares; 0 opens a window."""
        counts = self.levels[:self.size - length + 1]
        after = self.levels[length:].copy()
        after[-1] = 0  # a full window leaves the count; it has no square
        change = 2 * (after - counts) + 2
        change[-1] -= 1
        change[0] = 2 * after[0] + 1
        change[1:][counts[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))  # ties go to the fullest window

    def finish(self) -> None:
        """Close the windows still open: their pieces fill whole windows, and the rest powers of two."""
        pieces = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        left = sum(len(piece[2]) for piece in pieces)
        sizes = [self.size] * (left // self.size) + [1 << bit for bit in range(self.size.bit_length(), -1, -1) if left % self.size >> bit & 1]
        pieces.reverse()
        for size in sizes:
            window = []
            while size:
                doc, start, ids, total = pieces.pop()
                if len(ids) > size:
                    pieces.append((doc, start + size, ids[size:], total))
                window.append((doc, start, ids[:size], total))
                size -= len(window[-1][2])
            self._close(window)
        self.open.clear()
        self.levels[:] = 0


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, size: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most `size` ids made of all documents, each followed by `end_id`.

    Returns one row per piece: the document's id, `start` (its ids before the piece), `length`, `ids`
    (little-endian unsigned 32-bit), `ids_crc32`, `doc_tokens`, `sequence_id` and `offset` there. Each
    task packs its own documents online. It ends with sequences whose lengths are powers of two, so
    sequences are either full or need no padding. A null text is empty and gives its end id alone.
    """
    with open(tokenizer_path) as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return in_arrow(texts, partial(_pack, definition=definition, end_id=end_id, size=size), SCHEMA).withColumnRenamed("id", id_col)


def _pack(batches, definition, end_id, size):
    encoder, packer = text_encoder(definition.value), Packer(size, TaskContext.get().partitionId() << 32)
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            packer.add(doc, np.append(encoder.encode(text.as_py()), np.uint32(end_id)))
            if len(packer.done) >= 2000:
                yield _pieces(packer)
    packer.finish()
    yield _pieces(packer)


def _pieces(packer: Packer) -> pa.RecordBatch:
    done, packer.done = packer.done, []
    doc, start, ids, total, sequence, offset = zip(*done) if done else [()] * 6
    data = [part.astype("<u4").tobytes() for part in ids]
    longs = [pa.array(values, pa.int64()) for values in
             (doc, start, list(map(len, ids)), list(map(zlib.crc32, data)), total, sequence, offset)]
    return pa.RecordBatch.from_arrays([*longs[:3], pa.array(data, pa.binary()), *longs[3:]],
                                      ["id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
