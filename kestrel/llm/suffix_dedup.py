"""Removal of repeated byte strings: the first occurrence in a corpus stays, later ones go."""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import documents_by_key, fields, in_arrow, packed, unpacked
from kestrel.llm.repeats import repeated_runs

#: Length of the phrases that name suffixes, in bytes.
PHRASE = 24


def runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("id", "sub").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def covered(runs: list[dict] | None, window: int, length: int) -> np.ndarray:
    """Which of `length` symbols lie in a window that starts in one of the runs."""
    steps = np.zeros(length + 1, np.int64)
    for run in runs or ():
        steps[run["start"]] += 1
        steps[run["start"] + run["windows"] + window - 1] -= 1
    return np.cumsum(steps[:-1]) > 0


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                          as_text: bool = False) -> DataFrame:
    """Cut from every text the bytes covered by a `length`-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one. Strings never
    span two documents, overlapping ones all count, and all are judged on the texts as given.

    Returns one row per input row: the id, `n_bytes`, `n_removed`, `n_spans` (maximal removed
    runs), `kept` (the remaining bytes, binary as a cut can fall inside a character) and its SHA-256
    `kept_sha256`, and `row`, the other columns as a struct, whatever their names. With `as_text`, `kept` is
    text, without what is left of characters cut in two. Texts are read whole at any length; null and empty
    ones have nothing to remove. Different texts under one id (or a null id) are ordered by a hash; identical
    rows are one document, so neither removes the other. An empty table gives no rows.
    """
    keyed = documents_by_key(docs, id_col, text_col)
    found = runs_by_document(repeated_runs(keyed, length, min(PHRASE, length), by_word=False, keep_first=True))
    source = packed(documents_by_key(docs, id_col, text_col, with_row=True)).join(found, ["id", "sub"], "left").select("id", "text", "runs", "row")
    cut = in_arrow(source, partial(_cut, length=length, as_text=as_text), fields(
        source.select("row"), "", f"id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}, kept_sha256 string"))
    return cut.withColumn("id", F.nullif("id", F.lit(-(1 << 63)))).withColumnRenamed("id", id_col)


def _cut(batches, length, as_text):
    for batch in batches:
        out = []
        for text, runs in zip(unpacked(batch.column("text")), batch.column("runs").to_pylist()):
            gone = covered(runs, length, len(text)) if runs else np.zeros(len(text), bool)
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
            out.append((len(text), len(text) - len(kept), spans, kept.decode(errors="ignore") if as_text else kept, hashlib.sha256(kept).hexdigest()))
        columns = [pa.array(values, kind) for values, kind in zip(
            zip(*out) if out else [()] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), *columns],
                                         ["row", "id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
