import random
import re

import numpy as np
import pytest

from kestrel.llm import jaccard_join
from kestrel.llm.fingerprints import text_buffers
from kestrel.llm.jaccard_join import near_copies, partners, sketches


def brute_force(docs, percent=75):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {k: new if v == old else v for k, v in component.items()}
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in ids}


@pytest.mark.parametrize("block", [400_000, 3000])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "SMALL", 10)
    rng = random.Random(block)
    vocabulary = [f"w{i}" for i in range(300)]
    line = rng.choices(vocabulary, k=20)
    docs = [(i, " ".join(line + rng.choices(vocabulary, k=rng.randint(1, 60)))) for i in range(100)]  # one line in common
    base = rng.choices(vocabulary, k=120)
    for i in range(100, 260):  # copies changed at a few places, some of them copies of changed copies
        words = list(base) if i % 3 or i < 110 else docs[i - 7][1].split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
        docs.append((i, " ".join(words)))
    docs += [(300, None), (301, " \n"), (302, "one Two"), (303, "one\ttwo"), (304, "one"), (305, "a a a a a a a a")]
    rng.shuffle(docs)
    rows = near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (5, "A b c", 2), (5, "other", 3), (7, "other", 4), (7, "other", 4), (8, None, 5)],
                                 "doc_id long, text string, size int")
    rows = near_copies(docs).collect()
    assert len(rows) == 6 and {r.component_id for r in rows if r.doc_id != 8} == {None}
    assert near_copies(docs.limit(0)).collect() == []


@pytest.mark.parametrize("compared", [2000, 3])
def test_sketches_lose_no_partner(monkeypatch, compared):
    monkeypatch.setattr(jaccard_join, "COMPARED", compared)
    rng = np.random.default_rng(compared)
    regions = []
    for size in (1, 5, 100, 127, 250, 600, 3000):  # in each: a set, sets near it, and sets with nothing in common
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        near = [np.unique(np.append(base[int(size * cut):], rng.integers(0, 1 << 63, int(size * more), dtype=np.uint64)))
                for cut, more in [(0, 0), (0, .3), (.1, .1), (.2, 0), (.25, .3)]]
        apart = [np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64)) for _ in range(5)]
        regions.append(sorted(near + apart, key=len))
    sets = [members for region in regions for members in region]
    offsets = np.cumsum([0, *map(len, sets)])
    data, places = text_buffers(sketches(np.concatenate(sets), offsets))
    end = np.repeat(np.cumsum(list(map(len, regions))), list(map(len, regions)))
    found = partners(data.view("<u8"), places // 8, np.diff(offsets), end, 75)
    for at, members in enumerate(sets):
        common = [len(np.intersect1d(members, other)) for other in regions[at // 10]]
        linked = sum(100 * c >= 75 * (len(members) + len(other) - c) for c, other in zip(common, regions[at // 10])) > 1
        assert found[at] or not linked
    if compared > 10:
        assert found.sum() < 0.6 * len(found)


def test_long_words_that_collide_in_polynomial_hashes(spark):
    """The Thue-Morse word and its complement have equal hashes modulo 2**64 whatever the base."""
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: "b", 98: "a"})
    other = word.translate({97: "b", 98: "a"})
    got = near_copies(spark.createDataFrame([(1, word), (2, other), (3, word.upper())], "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in got} == {1: 1, 2: 2, 3: 1}
