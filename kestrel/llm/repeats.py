"""Repeated windows: which stretches of a fixed length occur more than once in a corpus.

A window is `window` consecutive bytes or words of one document. Listing every window of a corpus
would multiply it, so the texts are cut into units (see `fingerprints.units`): runs of window
starts that share their rarest phrase. The work is that of a sampled suffix array:

1. Each unit is the suffix of its document from the rarest phrase on, named by two leading tokens:
   the phrase and the unit's whole content. Spark samples splitters and range-partitions the
   suffixes by them; each bucket is sorted by multikey quicksort. Suffixes that agree in both
   tokens repeat as a whole.
2. One suffix of each class under a phrase with several classes is compared window by window,
   again in range partitions by phrase.
3. A phrase at the edge of a bucket may continue in the next one. Its windows that stand first in
   their bucket are dealt out by content and compared across buckets. So a phrase found in a third
   of all documents is spread over many tasks, and none has to hold it whole.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import column, in_arrow, packed, record_batches, task_count, unpacked, whole_partition, written
from kestrel.llm.fingerprints import Hasher, byte_symbols, mix, row_groups, text_buffers, units, words

RUNS = "id long, sub int, start long, windows int"

#: A window at the edge of a bucket: its content, as two hashes, and its place.
EDGE = np.dtype([("high", "i8"), ("low", "i8"), ("id", "i8"), ("sub", "i4"), ("start", "i8")])


def repeated_runs(docs: DataFrame, window: int, phrase: int, by_word: bool, keep_first: bool) -> DataFrame:
    """Runs of repeated window starts: (id, sub, start, windows), start counted in bytes or words.

    docs has (id, sub, text) as from `documents_by_key`. With `keep_first` the earliest occurrence
    (smallest id, sub, start) doesn't count as repeated; otherwise every occurrence does. The same
    place of a document that is listed twice isn't a repetition.
    """
    suffixes = in_arrow(docs, partial(_suffixes, window=window, phrase=phrase, by_word=by_word),
                        f"lead long, tail long, {RUNS}")
    buckets = suffixes.repartitionByRange(task_count(docs), "lead", "tail", "id", "sub", "start")
    sorted_out = written(in_arrow(buckets, partial(_compare_suffixes, keep_first=keep_first),
                                  f"lead long, {RUNS}, repeated boolean, check boolean"), "suffixes")
    checks = (sorted_out.where("check").groupBy("id", "sub")
              .agg(F.collect_list(F.struct("lead", "start", "windows")).alias("units")))
    pieces = in_arrow(packed(docs).dropDuplicates(["id", "sub"]).join(checks, ["id", "sub"]).select("id", "sub", "text", "units"),
                      partial(_cut_pieces, window=window, by_word=by_word), f"lead long, {RUNS}, piece binary")
    tasks = task_count(docs)
    by_phrase = pieces.repartitionByRange(tasks, "lead", "id", "sub", "start")
    compared = written(in_arrow(by_phrase, partial(_compare_windows, window=window, by_word=by_word, keep_first=keep_first, cells=tasks),
                                f"{RUNS}, cell int, edge binary"), "windows")
    edges = compared.where("edge is not null").select("cell", "edge").repartition(tasks, "cell")
    across = in_arrow(edges, partial(_compare_edges, keep_first=keep_first), RUNS)
    runs = ["id", "sub", "start", "windows"]
    return (sorted_out.where("repeated").select(runs)
            .union(compared.where("edge is null").select(runs)).union(across))


def symbols_of(data: np.ndarray, offsets: np.ndarray, by_word: bool, table: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit symbol for each byte or word, and each text's offsets in them."""
    symbols = byte_symbols(data, table)
    if not by_word:
        return symbols, offsets
    found = words(data, offsets)
    return mix(Hasher(symbols)(found.start, found.stop)), found.first


def _suffixes(batches, window, phrase, by_word):
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        ids, subs, found = column(batch, "id"), column(batch, "sub"), []
        for lo, hi in row_groups(offsets):
            symbols, edges = symbols_of(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], by_word)
            got = units(symbols, edges, window, phrase)
            found.append((got.phrase.view(np.int64), got.content.view(np.int64), got.row + lo, got.start, got.windows))
        if found:
            lead, tail, row, start, count = map(np.concatenate, zip(*found))
            yield from record_batches({"lead": lead, "tail": tail, "id": ids[row], "sub": subs[row], "start": start,
                                       "windows": count.astype(np.int32)})


def multikey_quicksort(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several keys; a key is looked at only among rows that agree in all before it."""
    order = np.argsort(keys[0], kind="quicksort")
    tied = np.zeros(len(order) + 1, bool)  # whether a row equals the one before it so far
    tied[1:-1] = keys[0][order[1:]] == keys[0][order[:-1]]
    for key in keys[1:]:
        rows = np.flatnonzero(tied[:-1] | tied[1:])
        if not len(rows):
            break
        group = np.cumsum(~tied[rows])
        order[rows] = order[rows][np.lexsort((key[order[rows]], group))]
        tied[1:-1] &= key[order[1:]] == key[order[:-1]]
    return order


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it in any key."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _repeats(new_class: np.ndarray, place: list[np.ndarray], keep_first: bool) -> np.ndarray:
    """Rows, sorted by class and place, that occur at an earlier place (or, not `keep_first`, at any other)."""
    first = np.flatnonzero(new_class)[np.cumsum(new_class) - 1]
    later = np.zeros(len(new_class), bool)
    for key in place:
        later |= key != key[first]
    if keep_first:
        return later
    return np.logical_or.reduceat(later, np.flatnonzero(new_class))[np.cumsum(new_class) - 1]


def _compare_suffixes(batches, keep_first):
    table = whole_partition(batches)
    if table is None:
        return
    keys = [column(table, name) for name in ("lead", "tail", "id", "sub", "start")]
    order = multikey_quicksort(keys)
    lead, tail, *place = (key[order] for key in keys)
    new_phrase = _firsts(lead)
    new_class = new_phrase | _firsts(tail)
    phrase = np.cumsum(new_phrase) - 1
    several = np.bincount(phrase, new_class)[phrase] > 1
    at_edge = (phrase == 0) | (phrase == phrase[-1])
    repeated = _repeats(new_class, place, keep_first)
    check = new_class & (several | at_edge)
    keep = repeated | check
    yield from record_batches({"lead": lead[keep], **dict(zip(("id", "sub", "start"), (key[keep] for key in place))),
                               "windows": column(table, "windows")[order][keep],
                               "repeated": repeated[keep], "check": check[keep]})


def _cut_pieces(batches, window, by_word):
    for batch in batches:
        rows, texts = batch.column("units").to_pylist(), unpacked(batch.column("text"))
        out = {name: [] for name in ("lead", "id", "sub", "start", "windows", "piece")}
        for key, sub, text, found in zip(batch.column("id").to_pylist(), batch.column("sub").to_pylist(), texts, rows):
            if by_word:
                at = words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            for unit in found:
                start, stop = unit["start"], unit["start"] + unit["windows"] + window - 1
                piece = text[at.start[start]:at.stop[stop - 1]] if by_word else text[start:stop]
                for name, value in (*unit.items(), ("id", key), ("sub", sub), ("piece", piece)):
                    out[name].append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[name], kind) for name, kind in (("lead", pa.int64()), ("id", pa.int64()), ("sub", pa.int32()),
             ("start", pa.int64()), ("windows", pa.int32()), ("piece", pa.binary()))],
            ["lead", "id", "sub", "start", "windows", "piece"])


def _compare_windows(batches, window, by_word, keep_first, cells):
    table = whole_partition(batches)
    if table is None:
        return
    data, offsets = text_buffers(table.column("piece").chunk(0))
    count = column(table, "windows").astype(np.int64)
    hashes = []
    for which in (0, 1):
        parts = []
        for lo, hi in row_groups(offsets):
            symbols, edges = symbols_of(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], by_word, which)
            starts = np.repeat(edges[:-1] - np.cumsum(count[lo:hi]) + count[lo:hi], count[lo:hi]) + np.arange(count[lo:hi].sum())
            parts.append(Hasher(symbols)(starts, starts + window).view(np.int64))
        hashes.append(np.concatenate(parts))
    row = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    lead, ids, subs = (column(table, name) for name in ("lead", "id", "sub"))
    start = column(table, "start")[row] + step
    order = multikey_quicksort([*hashes, ids[row], subs[row], start])
    new_class = _firsts(hashes[0][order], hashes[1][order])
    repeated, first = np.zeros(len(row), bool), np.zeros(len(row), bool)
    repeated[order] = _repeats(new_class, [ids[row[order]], subs[row[order]], start[order]], keep_first)
    first[order] = new_class
    begins = repeated.copy()
    begins[1:] &= ~repeated[:-1] | (row[1:] != row[:-1])
    runs = np.flatnonzero(begins)
    lengths = np.bincount(np.cumsum(begins)[repeated] - 1, minlength=len(runs)).astype(np.int32)
    yield from record_batches({"id": ids[row[runs]], "sub": subs[row[runs]], "start": start[runs], "windows": lengths,
                               "cell": pa.nulls(len(runs), pa.int32()), "edge": pa.nulls(len(runs), pa.binary())})
    at_edge = np.flatnonzero(first & ((lead == lead.min()) | (lead == lead.max()))[row])
    edge = np.empty(len(at_edge), EDGE)
    for name, values in (("high", hashes[0]), ("low", hashes[1]), ("id", ids[row]), ("sub", subs[row]), ("start", start)):
        edge[name] = values[at_edge]
    cell = (edge["high"] % cells).astype(np.int32)
    edge, cell = edge[np.argsort(cell, kind="stable")], np.sort(cell)
    cuts = np.flatnonzero(_firsts(cell)) if len(cell) else np.zeros(0, np.int64)
    zero = np.zeros(len(cuts), np.int64)
    yield from record_batches({"id": zero, "sub": zero.astype(np.int32), "start": zero, "windows": zero.astype(np.int32), "cell": cell[cuts],
                               "edge": pa.array([part.tobytes() for part in np.split(edge, cuts[1:])][:len(cuts)], pa.binary())})


def _compare_edges(batches, keep_first):
    table = whole_partition(batches)
    if table is None:
        return
    edge = np.concatenate([np.frombuffer(part.as_buffer(), EDGE) for part in table.column("edge")])
    edge = edge[multikey_quicksort([np.ascontiguousarray(edge[name]) for name in EDGE.names])]
    repeated = edge[_repeats(_firsts(edge["high"], edge["low"]), [edge["id"], edge["sub"], edge["start"]], keep_first)]
    yield from record_batches({**{name: np.ascontiguousarray(repeated[name]) for name in ("id", "sub", "start")},
                               "windows": np.ones(len(repeated), np.int32)})
