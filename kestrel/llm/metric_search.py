"""Exact search for the largest inner products with M-trees."""

from __future__ import annotations

import heapq
import pickle
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import in_arrow, written
from kestrel.llm.vectors import matrix, usable

#: Entries of a page, vectors of a tree, queries sent to a tree at once.
PAGE = 128
TREE = 8192
QUERIES = 512


class MTree:
    """A tree of metric nodes over integer vectors.

    Each page holds up to PAGE entries with their distance to the page's own centre; entries of inner
    pages also have a covering radius. One more coordinate lifts all vectors to equal length, so the
    nearest vector is the one with the largest inner product.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        squares = (self.vectors ** 2).sum(axis=1)
        self.square = squares.max()
        self.points = np.column_stack([self.vectors, np.sqrt(self.square - squares)])
        self.pages: list[tuple] = []
        self.root, self.radius = self._page(np.arange(len(ids)), self.points[0])

    def _page(self, rows: np.ndarray, centre: np.ndarray) -> tuple[int, float]:
        """Store rows below a centre; returns the page's number and covering radius."""
        apart = np.linalg.norm(self.points[rows] - centre, axis=1)
        if len(rows) <= PAGE:
            self.pages.append((True, rows, apart, None, None))
        else:
            fan = min(PAGE, -(-len(rows) // (PAGE // 2)))
            centres = rows[np.linspace(0, len(rows) - 1, fan).astype(int)]
            nearest = np.argmin(-2 * self.points[rows] @ self.points[centres].T + (self.points[centres] ** 2).sum(axis=1), axis=1)
            if len(np.unique(nearest)) == 1:  # copies of one vector
                nearest = np.arange(len(rows)) * fan // len(rows)
            used = np.unique(nearest)
            centres = centres[used]
            below = [self._page(rows[nearest == k], self.points[c]) for k, c in zip(used, centres)]
            self.pages.append((False, centres, np.linalg.norm(self.points[centres] - centre, axis=1),
                               np.array([number for number, _ in below]), np.array([radius for _, radius in below])))
        return len(self.pages) - 1, float(apart.max())

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k largest (score, -id), never the query's own row."""
        point = np.append(query.astype(np.float64), 0)
        base = float(query.astype(np.float64) @ query) + self.square
        best: list[tuple[int, int]] = []
        reach = np.inf  # distance of the worst result so far, a little widened for rounding
        start = float(np.linalg.norm(point - self.points[0]))
        queue = [(max(0.0, start - self.radius), self.root, start)]
        while queue and queue[0][0] <= reach:
            _, number, to_centre = heapq.heappop(queue)
            leaf, rows, apart, pages, radii = self.pages[number]
            near = np.abs(to_centre - apart) - (0 if leaf else radii) <= reach  # known without a distance
            rows = rows[near]
            if not len(rows):
                continue
            if leaf:
                scores = self.vectors[rows] @ point[:-1]
                if len(best) == k:
                    hopeful = scores >= best[0][0]
                    rows, scores = rows[hopeful], scores[hopeful]
                for score, row in zip(scores.astype(np.int64).tolist(), self.ids[rows].tolist()):
                    if row != query_id:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -row))
                if len(best) == k:
                    reach = np.sqrt(max(0.0, base - 2 * best[0][0])) + 1e-6
            else:
                distances = np.linalg.norm(self.points[rows] - point, axis=1)
                for bound, page, distance in zip((distances - radii[near]).tolist(), pages[near].tolist(), distances.tolist()):
                    if bound <= reach:
                        heapq.heappush(queue, (max(0.0, bound), page, distance))
        return sorted(best, reverse=True)


def largest_products(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that meets the SQL condition `is_query`: the k other rows with the largest inner products.

    Components count as floor(256 x). Returns (query_id, rank from 1, vec_id, score); ties go to the smaller
    id. Vectors that are null or empty, hold nulls or non-finite numbers, or have no id take no part, and
    only vectors of equal length are compared. A query never finds a row with its own id; a row listed
    twice is found twice. All vectors are split over trees, and every block of queries visits every tree.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.expr(is_query).alias("query"), F.col(vector_col).alias("vector"))
    points = written(in_arrow(rows, _quantised, "id long, query boolean, dims int, vector array<bigint>"), "points")
    sizes = points.groupBy("dims").agg(F.ceil(F.count("*") / TREE).cast("int").alias("trees"),
                                       F.greatest(F.lit(1), F.ceil(F.count_if("query") / QUERIES)).cast("int").alias("blocks"))
    dealt = points.join(sizes, "dims")
    spread = F.xxhash64("id", "vector")
    trees = dealt.withColumn("tree", F.pmod(spread, "trees").cast("int")).groupBy("dims", "blocks", "tree").applyInArrow(
        _build, "dims int, blocks int, tree_data binary")
    blocks = dealt.where("query").withColumn("block", F.pmod(spread, "blocks").cast("int")).groupBy("dims", "block").agg(
        F.collect_list(F.struct("id", "vector")).alias("queries"))
    visits = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(blocks, ["dims", "block"])
    found = in_arrow(visits.select("tree_data", "queries"), partial(_search, k=k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _quantised(batches):
    for batch in batches:
        rows, values = usable(batch.column("vector"))
        values = [np.floor(256 * vector).astype(np.int64) for vector in values]
        at = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(at), batch.column("query").take(at), pa.array(list(map(len, values)), pa.int32()),
             pa.array(values, pa.list_(pa.int64()))], ["id", "query", "dims", "vector"])


def _build(group: pa.Table) -> pa.Table:
    tree = MTree(group.column("id").to_numpy(), matrix(group.column("vector")))
    return pa.table({"dims": group.column("dims")[:1], "blocks": group.column("blocks")[:1],
                     "tree_data": pa.array([pickle.dumps(tree)], pa.binary())})


def _search(batches, k):
    for batch in batches:
        for data, queries in zip(batch.column("tree_data"), batch.column("queries")):
            tree, out = pickle.loads(data.as_buffer()), []
            for query_id, query in zip(queries.values.field("id").to_pylist(), matrix(queries.values.field("vector"))):
                out += [(query_id, -other, score) for score, other in tree.search(query_id, query, k)]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in (zip(*out) if out else [()] * 3)],
                                             ["query_id", "vec_id", "score"])
