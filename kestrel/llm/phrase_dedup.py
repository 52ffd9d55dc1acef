"""Removal of repeated phrases: every occurrence of a long word sequence that recurs anywhere goes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import documents_by_key, in_arrow, packed, unpacked
from kestrel.llm.repeats import repeated_runs
from kestrel.llm.suffix_dedup import runs_by_document

#: Words of the phrases by which recurring passages find each other.
PHRASE = 8

#: Bytes of text whose passages share one automaton, and words that one automaton may hold.
SHARD_BYTES = 4 << 20
AUTOMATON_WORDS = 1_000_000


def drop_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Cut from every text the words covered by a `length`-word sequence that also starts elsewhere.

    Words are runs of characters other than space and tab to carriage return, compared unchanged.
    Passages that recur are confirmed over the whole corpus first. Each shard of documents then
    compiles the passages seen in it into Aho-Corasick automata over words, and all its documents
    stream through them, which locates every occurrence.

    Returns one row per input row: the id, `n_words`, `n_removed`, `kept` (the remaining words
    joined by one space) and its SHA-256 `kept_sha256`. Null and empty texts have no words.
    Identical rows are one document, so neither makes the other repeat.
    """
    keyed = documents_by_key(docs, id_col, text_col)
    found = runs_by_document(repeated_runs(keyed, length, min(PHRASE, length), by_word=True, keep_first=False))
    cut = in_arrow(packed(keyed).join(found, ["id", "sub"], "left").select("id", "text", "runs"), partial(_cut, length=length),
                   "id long, n_words long, n_removed long, kept string, kept_sha256 string")
    return cut.withColumn("id", F.nullif("id", F.lit(-(1 << 63)))).withColumnRenamed("id", id_col)


def _passages(runs: list[dict], length: int) -> Iterator[tuple[int, int]]:
    """Maximal stretches of words in which every window recurs, as (start, stop)."""
    start = stop = None
    for run in sorted(runs, key=lambda run: run["start"]):
        if stop is not None and run["start"] <= stop - length + 1:
            stop = max(stop, run["start"] + run["windows"] + length - 1)
            continue
        if stop is not None:
            yield start, stop
        start, stop = run["start"], run["start"] + run["windows"] + length - 1
    if stop is not None:
        yield start, stop


def _automata(passages: set[tuple[int, ...]]) -> Iterator[ahocorasick.Automaton]:
    """Automata that hold all passages between them."""
    automaton, size = None, 0
    for passage in passages:
        if automaton is None:
            automaton, size = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE), 0
        automaton.add_word(passage, len(passage))
        size += len(passage)
        if size >= AUTOMATON_WORDS:
            automaton.make_automaton()
            yield automaton
            automaton = None
    if automaton is not None:
        automaton.make_automaton()
        yield automaton


def occurrences(documents: list[tuple[int, ...]], passages: set[tuple[int, ...]]) -> list[np.ndarray]:
    """For each document, which of its words lie in an occurrence of a passage."""
    steps = [np.zeros(len(document) + 1, np.int64) for document in documents]
    for automaton in _automata(passages):
        for document, step in zip(documents, steps):
            for last, size in automaton.iter(document) if document else ():
                step[last + 1 - size] += 1
                step[last + 1] -= 1
    return [np.cumsum(step[:-1]) > 0 for step in steps]


def _shard(texts: list[bytes], runs: list[list[dict] | None], length: int) -> Iterator[tuple]:
    numbers: dict[bytes, int] = {}
    split = [text.split() for text in texts]  # bytes split at exactly the separators
    documents = [tuple([numbers.setdefault(word, len(numbers)) for word in words]) for words in split]
    passages = {document[start:stop] for document, found in zip(documents, runs) if found
                for start, stop in _passages(found, length)}
    for words, gone in zip(split, occurrences(documents, passages)):
        removed = int(gone.sum())
        kept = b" ".join([word for word, out in zip(words, gone.tolist()) if not out] if removed else words)
        yield len(words), removed, kept, hashlib.sha256(kept).hexdigest()


def _cut(batches, length):
    for batch in batches:
        texts, runs = unpacked(batch.column("text")), batch.column("runs").to_pylist()
        out, lo, size = [], 0, 0
        for row, text in enumerate(texts):
            size += len(text)
            if size >= SHARD_BYTES or row == len(texts) - 1:
                out += _shard(texts[lo:row + 1], runs[lo:row + 1], length)
                lo, size = row + 1, 0
        columns = [pa.array(values, kind) for values, kind in zip(
            zip(*out) if out else [()] * 4, (pa.int64(), pa.int64(), pa.binary(), pa.string()))]
        columns[2] = columns[2].cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_words", "n_removed", "kept", "kept_sha256"])
