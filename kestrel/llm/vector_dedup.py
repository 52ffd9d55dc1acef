"""Near-duplicate vectors by cosine, exactly, in tiles compared along principal components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import in_arrow, written
from kestrel.llm.components import connected, roots
from kestrel.llm.vectors import matrix, usable

#: Vectors on each side of a tile, and pairs whose remaining components are multiplied at once.
BLOCK = 1024
PAIRS = 1 << 16


def link_near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least `threshold`.

    Returns a row per id: `n_links` (vectors with other ids that it is linked with), `component_id` (the
    smallest id reachable by links) and `kept` (whether that is its own). Vectors that are null, empty,
    zero, or hold nulls or non-finite numbers link with nothing, nor do vectors without a label or of
    different lengths. Vectors listed under one id are one row, whose links are those of all its
    vectors together; a null id is an id too, the smallest, but its component is null.
    """
    rows = vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                          F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    valid = written(in_arrow(rows.where("label is not null"), _valid, "id long, label string, dims int, vector array<double>"), "vectors")
    blocks = valid.groupBy("label", "dims").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = valid.join(blocks, ["label", "dims"]).withColumn("block", F.pmod(F.xxhash64("id", "vector"), "blocks").cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "dims", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "vector")
    bases = principal_components(valid)
    found = written(tiles.groupBy("label", "dims", "i", "j").applyInArrow(
        lambda tile: _compare(tile, threshold, bases), "id long, links long, root long"), "near")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    every = rows.select("id").distinct().join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    own = F.coalesce("component", "id")
    null = F.lit(-(1 << 63))
    return every.select(F.nullif("id", null).alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.nullif(own, null).alias("component_id"), (own == F.col("id")).alias("kept"))


def _valid(batches):
    for batch in batches:
        rows, vectors = usable(batch.column("vector"), zero=False)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows)), batch.column("label").take(pa.array(rows)),
             pa.array([len(vector) for vector in vectors], pa.int32()), pa.array(vectors, pa.list_(pa.float64()))],
            ["id", "label", "dims", "vector"])


def principal_components(valid: DataFrame) -> dict[int, np.ndarray]:
    """For the most frequent vector length: an orthonormal basis, the direction of most weight first.

    Comparing is exact in any basis; this one lets most pairs drop out after a few components.
    """
    common = valid.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    if common is None or common.dims > 4096:
        return {}
    sums = in_arrow(valid.where(F.col("dims") == common.dims).select("vector"), _moments, "i int, row array<double>")
    cells = sums.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    moments = np.zeros((common.dims, common.dims))
    moments[cells.i, cells.j] = cells.x
    return {common.dims: np.linalg.eigh(moments)[1][:, ::-1].copy()}


def _moments(batches):
    total = 0
    for batch in batches:
        if batch.num_rows:
            units = matrix(batch.column("vector"))
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            total = total + units.T @ units
    if not np.isscalar(total):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])


def near_pairs(left: np.ndarray, right: np.ndarray, basis: np.ndarray | None, threshold: float):
    """Pairs (i, j) of rows with a cosine of at least `threshold`, in parts.

    The product over the leading components, plus the largest that the others could add by their
    norms, bounds the cosine from above; pairs whose bound falls below the threshold stop there.
    """
    norms = [np.linalg.norm(side, axis=1) for side in (left, right)]
    turned = [side / norm[:, None] @ (basis if basis is not None else np.eye(side.shape[1])) for side, norm in zip((left, right), norms)]
    dims = left.shape[1]
    cuts = [*(cut for cut in (8, 16, 32) if cut < dims), dims]
    rest = {cut: [np.sqrt(np.maximum(0, (side[:, cut:] ** 2).sum(axis=1))) for side in turned] for cut in cuts}
    least, first = threshold - 1e-9, cuts[0]
    for lo in range(0, len(left), 128):
        bound = turned[0][lo:lo + 128, :first] @ turned[1][:, :first].T
        rows, columns = np.nonzero(bound + np.outer(rest[first][0][lo:lo + 128], rest[first][1]) >= least)
        for at in range(0, len(rows), PAIRS):
            i, j = rows[at:at + PAIRS], columns[at:at + PAIRS]
            product, i = bound[i, j], i + lo
            for start, stop in zip(cuts, cuts[1:]):
                product = product + np.einsum("ij,ij->i", turned[0][i, start:stop], turned[1][j, start:stop])
                on = product + rest[stop][0][i] * rest[stop][1][j] >= least
                i, j, product = i[on], j[on], product[on]
            exact = np.einsum("ij,ij->i", left[i], right[j]) / (norms[0][i] * norms[1][j]) >= threshold
            yield i[exact], j[exact]


def _compare(tile: pa.Table, threshold: float, bases: dict[int, np.ndarray]) -> pa.Table:
    ids, block = tile.column("id").to_numpy(), tile.column("block").to_numpy()
    order = np.lexsort((ids, block))
    ids, block, values = ids[order], block[order], matrix(tile.column("vector"))[order]
    inner = tile.column("i")[0].as_py() == tile.column("j")[0].as_py()
    split = 0 if inner else int(np.searchsorted(block, block[-1]))
    counts, ends = np.zeros(len(ids), np.int64), ([], [])
    if inner or split:
        for i, j in near_pairs(values if inner else values[:split], values[split:], bases.get(values.shape[1]), threshold):
            j = j + split
            other = ids[i] != ids[j]
            i, j = i[other], j[other]
            counts += np.bincount(i, minlength=len(ids)) + (0 if inner else np.bincount(j, minlength=len(ids)))
            once = i < j
            ends[0].append(i[once])
            ends[1].append(j[once])
    linked = np.flatnonzero(counts)
    root = roots(len(ids), *(np.concatenate(end) for end in ends)) if len(linked) else counts
    return pa.table({"id": ids[linked], "links": counts[linked], "root": ids[root[linked]]})
