import collections

import numpy as np
import pytest

from kestrel.llm import metric_search, vector_dedup
from kestrel.llm.components import connected
from kestrel.llm.metric_search import largest_products
from kestrel.llm.vector_dedup import link_near_vectors

ODD = [None, [], [None, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.0] * 6, [1.0, 2.0]]


def table(spark, seed, n=700):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 6))
    values = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, 6)) * rng.choice([0, 0.1, 0.5], n)[:, None]
    values[n // 2:] = np.where(rng.random(n - n // 2)[:, None] < 0.6, values[0], values[n // 2:])  # one vector is very common
    rows = [(int(i), v.astype(np.float32).tolist(), int(i % 3) if i % 11 else None) for i, v in enumerate(values)]
    rows += [(n + i, v, 1) for i, v in enumerate(ODD)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 100)
    rows, df = table(spark, 1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(df).collect()}
    good = {i: np.array(v, float) for i, v, label in rows if label is not None and v not in ODD[:6] and i != 703}
    labels = {i: label for i, _, label in rows}
    links = collections.defaultdict(set)
    for a, x in good.items():
        for b, y in good.items():
            if a < b and labels[a] == labels[b] and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.93:
                links[a].add(b)
                links[b].add(a)
    component = {}
    for i, _, _ in rows:
        todo = [i] if i not in component else []
        while todo:
            node = todo.pop()
            if node not in component:
                component[node] = i
                todo += links[node]
    assert got == {i: (len(links[i]), component[i], component[i] == i) for i, _, _ in rows}
    assert link_near_vectors(df.limit(0)).collect() == []


@pytest.mark.parametrize("tree", [100, 10_000])
def test_largest_products(spark, monkeypatch, tree):
    monkeypatch.setattr(metric_search, "TREE", tree)
    monkeypatch.setattr(metric_search, "PAGE", 16)
    rows, df = table(spark, 2)
    got = [tuple(r) for r in largest_products(df, "vec_id % 20 = 0").orderBy("query_id", "rank").collect()]
    good = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v, _ in rows if v not in ODD[:3] and i not in (703, 704)}
    want = []
    for q in sorted(good):
        if q % 20 == 0:
            best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))[:5]
            want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == want
    assert largest_products(df.limit(0), "vec_id % 20 = 0").collect() == []


def test_components_of_a_long_chain(spark):
    rng = np.random.default_rng(0)
    names = rng.permutation(60).tolist()
    links = [(a, b) for a, b in zip(names[:40], names[1:40])] + [(a, b) for a, b in zip(names[40:], names[41:])] + [(5, 5)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(names[:40], min(names[:40])), **dict.fromkeys(names[40:], min(names[40:]))}
