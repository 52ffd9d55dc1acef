"""Token files: ids packed into the fewest bits that hold the vocabulary, readable from any place.

A file is, little-endian throughout:

    8 bytes   the mark KTOKENS1
    5 x u64   bits per id, ids per block, documents, ids, blocks
    u64 each  a document's id (signed; the smallest value stands for null)
    u64 each  the place just after a document's last id
    u64 each  a block's offset from the start of the file
    blocks    64 ids take as many 64-bit words as an id has bits; the last block is filled with zeros
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import in_arrow, task_count, written
from kestrel.llm.tokenizing import text_encoder

MARK = b"KTOKENS1"
BLOCK = 4096  # ids; a multiple of 64


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids, filled up to a multiple of 64, at a fixed width."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(rows), bits), np.uint64)
    for place in range(64):
        word, shift = divmod(place * bits, 64)
        words[:, word] |= rows[:, place] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, place] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    words = np.frombuffer(data, "<u8").reshape(-1, bits)
    ids = np.empty((len(words), 64), np.uint64)
    for place in range(64):
        word, shift = divmod(place * bits, 64)
        ids[:, place] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            ids[:, place] |= words[:, word + 1] << np.uint64(64 - shift)
    return (ids.reshape(-1) & np.uint64((1 << bits) - 1)).astype("<u4")


class TokenFile:
    """Reads ids and documents from anywhere in a file."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
        self.file = system.open_input_file(inner)
        head = self.file.read(len(MARK) + 40)
        if head[:len(MARK)] != MARK:
            raise ValueError(f"not a token file: {path}")
        self.bits, self.block, documents, self.n_ids, blocks = (int(x) for x in np.frombuffer(head[len(MARK):], "<u8"))
        self.doc_ids = np.frombuffer(self.file.read(8 * documents), "<i8")
        self.ends = np.frombuffer(self.file.read(8 * documents), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(self.file.read(8 * blocks), "<u8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids [start, stop) of the file; only the blocks that hold them are read."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // self.block, (stop - 1) // self.block
        self.file.seek(int(self.offsets[first]))
        data = self.file.read((last - first + 1) * self.block // 8 * self.bits)
        return unpack_ids(data, self.bits)[start - first * self.block:stop - first * self.block]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, start, ids) in stored order; many blocks are read at a time."""
        start, first, held = 0, 0, np.zeros(0, "<u4")
        for doc_id, end in zip(self.doc_ids.tolist(), self.ends.tolist()):
            if end > first + len(held):
                first, held = start, self.ids(start, min(max(end, start + 64 * self.block), self.n_ids))
            yield doc_id, start, held[start - first:end - first]
            start = end


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, put `end_id` after it, and write the ids in ascending order of documents.

    `folder` must be reachable from all executors. A task writes a file under a name of its own, and
    the returned list of files (file, part, n_documents, n_ids, first_id: the ids in all files before)
    names those of successful tasks only, so repeated tasks do no harm. A null text is empty; a null id
    comes first; rows that share an id are ordered by text.
    """
    with open(tokenizer_path) as file:
        definition = file.read()
    bits = max(end_id, text_encoder(definition).tokenizer.get_vocab_size() - 1).bit_length()
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(task_count(docs), "id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    files = written(in_arrow(ordered, partial(_write, folder=folder, definition=shared, end_id=end_id, bits=bits),
                             "file string, part int, n_documents long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _write(batches, folder, definition, end_id, bits):
    encoder, part = text_encoder(definition.value), TaskContext.get().partitionId()
    doc_ids, sizes, blocks, waiting, held = [], [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id))
            doc_ids.append(doc_id)
            sizes.append(len(ids))
            waiting.append(ids)
            held += len(ids)
            if held >= 64 * BLOCK:
                joined = np.concatenate(waiting)
                full = held // BLOCK * BLOCK
                blocks.append(pack_ids(joined[:full], bits))
                waiting, held = [joined[full:]], held - full
    if not doc_ids:
        return
    last = np.zeros(-(-held // BLOCK) * BLOCK, np.uint32)
    last[:held] = np.concatenate(waiting)
    blocks.append(pack_ids(last, bits))
    n_ids, size = sum(sizes), BLOCK // 8 * bits
    n_blocks = -(-n_ids // BLOCK)
    start = len(MARK) + 40 + 16 * len(doc_ids) + 8 * n_blocks
    name = f"{folder.rstrip('/')}/tokens-{part:06d}-{uuid.uuid4().hex[:12]}.bin"
    system, inner = fs.FileSystem.from_uri(name) if "://" in name or name.startswith("file:") else (fs.LocalFileSystem(), name)
    system.create_dir(os.path.dirname(inner), recursive=True)
    with system.open_output_stream(inner) as out:
        out.write(MARK + np.array([bits, BLOCK, len(doc_ids), n_ids, n_blocks], "<u8").tobytes())
        out.write(np.array(doc_ids, "<i8").tobytes() + np.cumsum(sizes).astype("<u8").tobytes())
        out.write((start + size * np.arange(n_blocks)).astype("<u8").tobytes())
        for block in blocks:
            out.write(block)
    yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()),
                                      "n_documents": [len(doc_ids)], "n_ids": [n_ids]})


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files: (doc_id, start, n_tokens, ids_crc32), start counted over all files."""
    spread = files.repartition(max(1, files.count()), "file")
    read = in_arrow(spread.select("file", "first_id"), _read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def _read(batches):
    for batch in batches:
        for path, first in zip(batch.column("file").to_pylist(), batch.column("first_id").to_pylist()):
            rows = [(doc_id, first + start, len(ids), zlib.crc32(ids.tobytes())) for doc_id, start, ids in TokenFile(path).documents()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in zip(*rows)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])
