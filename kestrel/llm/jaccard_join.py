"""Groups of near-copies: an exact join of documents by the Jaccard similarity of their word n-grams.

1. Every text becomes the set of its n-grams, hashed. Equal sets are linked at once, and one of them
   stands for all.
2. Two sets with similarity t or more share a member among the first n - ceil(t n) + 1 of either, in
   any order that both follow. Rare n-grams come first here, by counts over all documents in a table
   of fixed size, so common lines bring nobody together. All that two sets share comes at or after
   the first such member, so its places bound the sizes of sets that can match. The sets that share a
   member and match so far form a region, named by one of them.
3. Sets also have sketches: bitmaps of their members' parity, whose Hamming distance is never above the
   number of members by which two sets differ. What has no partner within reach by size and sketch
   leaves its region, so only texts that may have a near-copy travel.
4. Regions are joined in the metric space of Jaccard distances: pivots create Voronoi regions, sets
   within the triangle-inequality window of a boundary are replicated across it, and each region is
   joined the same way. A region beyond the size of a task is split into blocks, and all pairs of
   blocks are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import column, documents_by_key, in_arrow, packed, record_batches, squeezed, task_count, unpacked, whole_partition, written
from kestrel.llm.components import connected
from kestrel.llm.fingerprints import LOWER, Hasher, byte_symbols, mix, row_groups, text_buffers, words

#: Bytes of a word beyond which polynomial hashes can be made to collide.
LONG_WORD = 64

#: Counters of the n-gram frequencies, and how many travel together.
CELLS = 1 << 20
STRIPE = 1 << 14

#: Set members that one side of a join in a task may hold.
BLOCK = 400_000

#: Rows of a region with which a sketch is compared; beyond that the exact join decides.
COMPARED = 2000

#: The same for the sets that share an n-gram; beyond that all of them form a region.
MATCHED = 100

#: Sets joined without further pivots, and pivots of a region.
SMALL, PIVOTS = 48, 6


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word n-grams as hashes, end to end, and each text's offsets in them.

    A-Z count as lower case. A text of fewer than n words has its whole sequence as one n-gram.
    """
    data = LOWER[data]
    found = words(data, offsets)
    symbols = mix(Hasher(byte_symbols(data))(found.start, found.stop))
    for k in np.flatnonzero(found.stop - found.start > LONG_WORD):
        digest = hashlib.blake2b(data[found.start[k]:found.stop[k]], digest_size=8).digest()
        symbols[k] = np.frombuffer(digest, np.uint64)[0]
    sizes = np.diff(found.first)
    grams = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    row = np.repeat(np.arange(len(sizes)), grams)
    start = np.arange(len(row)) - np.repeat(np.cumsum(grams) - grams, grams) + found.first[row]
    hashes = mix(Hasher(symbols)(start, start + np.minimum(n, sizes[row])))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(sizes) + 1))


def sketches(members: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A bitmap for each set: a bit is the parity of the members that fall on it.

    It has a bit or more for each member, in a power of two of 64-bit words, at least two.
    """
    sizes = np.diff(offsets)
    width = 1 << np.ceil(np.log2(np.maximum(sizes, 128) / 64)).astype(np.int64)
    ends = np.cumsum(width)
    bit = (members >> np.uint64(20)).astype(np.int64) & np.repeat(64 * width - 1, sizes)
    parity = np.bincount(np.repeat(64 * (ends - width), sizes) + bit, minlength=64 * width.sum()) & 1
    data = np.packbits(parity.astype(np.uint8), bitorder="little")
    places = np.append(0, 8 * ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(places), pa.py_buffer(data)])


def near_copies(docs: DataFrame, percent: int = 75, n: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose word n-gram sets have 100 |A and B| >= percent |A or B|.

    Returns one row per input row: the id, `n_shingles` (size of its set) and `component_id` (the smallest
    id reachable by links, itself included). Null texts and texts without words have no n-gram and link
    with nothing. Rows that share an id are one node: what one links with, the others reach. A null id
    is the smallest of all, and a null component stands for it.
    """
    keyed = documents_by_key(docs, id_col, text_col)
    scanned = written(in_arrow(keyed, partial(_sets, n=n), "id long, sub int, size int, high long, low long, sketch binary, stripe int, counts binary"), "sets")
    sets = scanned.where("stripe is null")
    every = sets.where("size > 0").groupBy("high", "low").agg(F.min(F.struct("id", "sub", "size", "sketch")).alias("first"))
    chosen = written(every.select("high", "low", "first.*"), "chosen")
    stripes = scanned.where("stripe is not null").select("stripe", "counts").repartition("stripe").sortWithinPartitions("stripe")
    frequency = np.zeros(CELLS, np.int64)
    for row in in_arrow(stripes, _sum_stripes, "stripe int, counts binary").collect():  # CELLS / STRIPE rows
        frequency[row.stripe * STRIPE:][:STRIPE] = np.frombuffer(row.counts, np.int64)
    frequencies = docs.sparkSession.sparkContext.broadcast(frequency)

    keys = in_arrow(keyed, partial(_rare_ngrams, n=n, percent=percent, frequencies=frequencies), "key long, high long, low long, size int, reach int")
    dealt = keys.repartitionByRange(task_count(docs), "key", "high", "low")
    shared = written(in_arrow(dealt, _regions, "high long, low long, pivot long, edge long"), "regions")
    edges = shared.where("edge is not null")
    across = edges.groupBy("edge").agg(F.min("pivot").alias("first"))
    members = (shared.where("edge is null").select("pivot", "high", "low")
               .union(edges.join(across, "edge").select(F.col("first").alias("pivot"), "high", "low")).distinct())
    placed = members.join(chosen, ["high", "low"])
    regions = placed.groupBy("pivot").agg(F.count("*").alias("sets"), F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    rows = placed.join(regions.where("sets > 1"), "pivot").withColumn("block", F.pmod("high", "blocks").cast("int"))
    tiles = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "sub", "size", "sketch", "pivot", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    within_reach = in_arrow(tiles.repartition(task_count(docs), "pivot", "i", "j"), partial(_within_reach, percent=percent),
                            "id long, sub int, pivot long, i int, j int")
    texts = packed(keyed).dropDuplicates(["id", "sub"]).join(written(within_reach, "within-reach"), ["id", "sub"])
    grouped = texts.repartition(task_count(docs), "pivot", "i", "j").sortWithinPartitions("pivot", "i", "j", "id")
    links = in_arrow(grouped, partial(_join_regions, n=n, percent=percent), "a long, b long")

    copies = sets.where("size > 0").join(chosen.select("high", "low", F.col("id").alias("b")), ["high", "low"]).select(F.col("id").alias("a"), "b")
    groups = connected(links.union(copies)).withColumnRenamed("node", "id")
    null = F.lit(-(1 << 63))
    return sets.join(groups, "id", "left").select(
        F.nullif("id", null).alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.nullif(F.coalesce("component", "id"), null).alias("component_id"))


def _scan(batches, n):
    """(batch, first row, members, offsets, fingerprint of each set as two numbers) for groups of rows."""
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        for lo, hi in row_groups(offsets):
            members, edges = ngram_sets(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], n)
            sums = [np.append(np.uint64(0), np.cumsum(part)) for part in (members, mix(members + np.uint64(1)))]
            high, low = ((total[edges[1:]] - total[edges[:-1]]).view(np.int64) for total in sums)
            yield batch, lo, members, edges, high, low


def _sets(batches, n):
    frequency = np.zeros(CELLS, np.int64)
    for batch, lo, members, edges, high, low in _scan(batches, n):
        np.add.at(frequency, (members % np.uint64(CELLS)).astype(np.int64), 1)
        rows = len(high)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").slice(lo, rows), batch.column("sub").slice(lo, rows), pa.array(np.diff(edges), pa.int32()),
             pa.array(high), pa.array(low), sketches(members, edges), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())],
            ["id", "sub", "size", "high", "low", "sketch", "stripe", "counts"])
    stripes = range(CELLS // STRIPE)
    long, short = pa.nulls(len(stripes), pa.int64()), pa.nulls(len(stripes), pa.int32())
    yield from record_batches({"id": long, "sub": short, "size": short, "high": long, "low": long,
                               "sketch": pa.nulls(len(stripes), pa.binary()), "stripe": pa.array(stripes, pa.int32()),
                               "counts": pa.array([squeezed(part.astype("<u4").tobytes()) for part in frequency.reshape(-1, STRIPE)], pa.binary())})


def _sum_stripes(batches):
    for stripe in _groups(batches, ["stripe"]):
        total = np.zeros(STRIPE, np.int64)
        for chunk in stripe.column("counts").chunks:
            for counts in unpacked(chunk):
                total += np.frombuffer(counts, "<u4")
        yield pa.RecordBatch.from_arrays([stripe.column("stripe").chunk(0)[:1], pa.array([total.tobytes()], pa.binary())], ["stripe", "counts"])


def _rare_ngrams(batches, n, percent, frequencies):
    seen: set[int] = set()
    for _, _, members, edges, high, low in _scan(batches, n):
        sizes = np.diff(edges)
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((members, frequencies.value[(members % np.uint64(CELLS)).astype(np.int64)], row))
        rank = np.arange(len(row)) - edges[row]
        fresh = np.array([value not in seen for value in high.tolist()], bool)  # copies in one task speak once
        if len(seen) < 1_000_000:
            seen.update(high.tolist())
        first = (rank < (sizes - -(-percent * sizes // 100) + 1)[row]) & fresh[row]
        own = sizes[row[first]]
        reach = (own - rank[first]) * (100 + percent) // percent - own  # the largest set that can match from this member on
        yield from record_batches({"key": members[order][first].view(np.int64), "high": high[row[first]], "low": low[row[first]],
                                   "size": own.astype(np.int32), "reach": np.minimum(reach, (1 << 31) - 1).astype(np.int32)})


def _regions(batches):
    table = whole_partition(batches)
    if table is None:
        return
    names = ("key", "high", "low", "size", "reach")
    key, high, low, size, reach = (column(table, name) for name in names)
    order = np.lexsort((low, high, size, key))
    key, high, low, size, reach = (values[order] for values in (key, high, low, size, reach))
    new = np.append(True, key[1:] != key[:-1])
    again = np.append(False, ~new[1:] & (high[1:] == high[:-1]) & (low[1:] == low[:-1]))
    group = np.cumsum(new) - 1
    pivot = high[np.flatnonzero(new)][group]
    at_edge = (group == 0) | (group == group[-1])
    inner = np.flatnonzero(~again & ~at_edge)
    inner = inner[matching(group[inner], size[inner], reach[inner])]
    _, first, place = np.unique(group[inner], return_index=True, return_inverse=True)
    named = np.unique(np.column_stack([high[inner[first]][place], high[inner], low[inner]]), axis=0)
    yield from record_batches({"high": named[:, 1], "low": named[:, 2], "pivot": named[:, 0], "edge": pa.nulls(len(named), pa.int64())})
    outer = np.flatnonzero(~again & at_edge)
    yield from record_batches({"high": high[outer], "low": low[outer], "pivot": pivot[outer], "edge": key[outer]})


def matching(group: np.ndarray, size: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Which rows have another one in their group such that neither's size is beyond the other's reach.

    Rows are sorted by group and size.
    """
    found, active, step = np.zeros(len(group), bool), np.arange(len(group)), 0
    while len(active):
        step += 1
        active = active[active + step < len(group)]
        active = active[(group[active + step] == group[active]) & (size[active + step] <= reach[active])]
        if step > MATCHED:
            return found | np.isin(group, group[active])
        both = active[reach[active + step] >= size[active]]
        found[both] = found[both + step] = True
    return found


def _within_reach(batches, percent):
    table = whole_partition(batches)
    if table is None:
        return
    size = column(table, "size").astype(np.int64)
    order = np.lexsort((size, column(table, "j"), column(table, "i"), column(table, "pivot")))
    table, size = table.take(pa.array(order)), size[order]
    keys = np.column_stack([column(table, name) for name in ("pivot", "i", "j")])
    new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
    end = np.append(np.flatnonzero(new), len(new))[np.cumsum(new)]  # of each row's region
    data, offsets = text_buffers(table.column("sketch").combine_chunks())
    found = partners(data.view("<u8"), offsets // 8, size, end, percent)
    yield from table.filter(pa.array(found)).select(["id", "sub", "pivot", "i", "j"]).to_batches(max_chunksize=100_000)


def partners(sketch: np.ndarray, offsets: np.ndarray, size: np.ndarray, end: np.ndarray, percent: int) -> np.ndarray:
    """Which rows may have the similarity with another one of their region.

    Rows are sorted by region and size; `end` is the place after a row's region. Sketches of different
    widths are compared at the smaller one, to which the larger is folded.
    """
    width, found = np.diff(offsets), np.zeros(len(size), bool)

    def folded(rows: np.ndarray, words: int) -> np.ndarray:
        out = np.zeros((len(rows), words), np.uint64)
        for start in range(0, int(width[rows].max()), words):
            wide = np.flatnonzero(width[rows] > start)
            out[wide] ^= sketch[offsets[rows[wide], None] + start + np.arange(words)]
        return out

    active, step = np.arange(len(size)), 0
    while len(active):
        step += 1
        active = active[active + step < end[active]]
        active = active[100 * size[active] >= percent * size[active + step]]  # later ones are no smaller
        if step > COMPARED:
            return found | np.isin(end, end[active])
        open_pairs = active[~(found[active] & found[active + step])]
        for words in np.unique(width[open_pairs]):
            rows = open_pairs[width[open_pairs] == words]
            for part in np.array_split(rows, len(rows) * words // 1_000_000 + 1):
                if len(part):
                    apart = np.bitwise_count(folded(part, words) ^ folded(part + step, words)).sum(axis=1, dtype=np.int64)
                    both = size[part] + size[part + step]
                    near = part[(100 + percent) * (both - apart) >= 2 * percent * both]
                    found[near] = found[near + step] = True
    return found


class RegionJoin:
    """Joins sets given as numbers end to end, and keeps what is connected."""

    def __init__(self, members: np.ndarray, offsets: np.ndarray, percent: int):
        names, self.members = np.unique(members, return_inverse=True)
        self.offsets, self.sizes, self.percent = offsets, np.diff(offsets), percent
        self.radius = 1 - percent / 100 + 1e-9
        self.marked = np.zeros(len(names), bool)
        self.root = np.arange(len(self.sizes))

    def distances(self, pivot: int, rows: np.ndarray) -> np.ndarray:
        """Jaccard distances from a set to others; those within the threshold are linked."""
        own = self.members[self.offsets[pivot]:self.offsets[pivot + 1]]
        self.marked[own] = True
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        hits = np.append(0, np.cumsum(self.marked[self.members[np.repeat(self.offsets[rows] - ends + sizes, sizes) + np.arange(ends[-1])]]))
        self.marked[own] = False
        common = hits[ends] - hits[ends - sizes]
        union = sizes + len(own) - common
        linked = np.unique(self.root[rows[100 * common >= self.percent * union]])
        if len(linked):
            together = np.append(linked, self.root[pivot])
            self.root[np.isin(self.root, together)] = together.min()
        return 1 - common / union

    def join(self, rows: np.ndarray) -> None:
        """Find what is connected among rows."""
        if len(rows) < 2 or (self.root[rows] == self.root[rows[0]]).all():
            return
        if len(rows) <= SMALL:
            return self.sweep(rows, np.zeros((0, len(rows))))
        counts = np.bincount(self.members[np.concatenate([np.arange(*self.offsets[row:row + 2]) for row in rows])])
        central = np.array([counts[self.members[self.offsets[row]:self.offsets[row + 1]]].mean() for row in rows])
        pivots = rows[[int(np.argmax(central)), *np.linspace(0, len(rows) - 1, PIVOTS - 1).astype(int)]]
        apart = np.array([self.distances(pivot, rows) for pivot in np.unique(pivots)])
        nearest, least = apart.argmin(axis=0), apart.min(axis=0)
        regions = [np.flatnonzero((nearest == k) | (apart[k] <= least + 2 * self.radius)) for k in np.unique(nearest)]
        if max(map(len, regions)) > 0.7 * len(rows):
            return self.sweep(rows, apart)
        for region in regions:
            self.join(rows[region])

    def sweep(self, rows: np.ndarray, apart: np.ndarray) -> None:
        """Compare each set with the later ones that no distance to a pivot and no link so far rules out."""
        for at in range(len(rows) - 1):
            later = np.flatnonzero(self.root[rows[at + 1:]] != self.root[rows[at]]) + at + 1
            for distance in apart:
                later = later[np.abs(distance[later] - distance[at]) <= self.radius]
            size = self.sizes[rows[at]]
            later = later[(100 * np.minimum(self.sizes[rows[later]], size) >= self.percent * np.maximum(self.sizes[rows[later]], size))]
            if len(later):
                self.distances(rows[at], rows[later])


def _groups(batches, names: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the named columns, from sorted batches."""
    held, held_key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([column(batch, name) for name in names])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for lo, hi in zip(cuts, cuts[1:]):
            if held and held_key != tuple(keys[lo]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            held_key = tuple(keys[lo])
    if held:
        yield pa.Table.from_batches(held)


def _join_regions(batches, n, percent):
    for region in _groups(batches, ["pivot", "i", "j"]):
        ids, texts = column(region, "id"), [text for chunk in region.column("text").chunks for text in unpacked(chunk)]
        members, offsets = ngram_sets(*text_buffers(pa.array(texts, pa.large_binary())), n)
        work = RegionJoin(members, offsets, percent)
        work.join(np.arange(len(ids)))
        linked = np.flatnonzero(work.root != np.arange(len(ids)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[work.root[linked]])], ["a", "b"])
