import collections
import hashlib
import random
import re

from kestrel.llm.phrase_dedup import drop_repeated_phrases


def brute_force(docs, length):
    split = {doc_id: re.findall(r"[^ \t-\r]+", text or "") for doc_id, text in docs}
    seen = collections.Counter(tuple(w[i:i + length]) for w in split.values() for i in range(len(w) - length + 1))
    out = {}
    for doc_id, words in split.items():
        gone = set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i:i + length])] > 1:
                gone.update(range(i, i + length))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "é", "B", "c d", "e."]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(8, 30))] for _ in range(10)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.4 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 15))]
        docs.append((i, "".join(w + rng.choice([" ", "\n", "\t ", " "]) for w in words)))
    docs += [(200 + i, " ".join(passages[0])) for i in range(60)] + [(300, None), (301, " \n"), (302, "x " * 500)]
    rows = drop_repeated_phrases(spark.createDataFrame(docs, "doc_id long, text string"), length=12).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == brute_force(docs, 12)


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 1), (None, text + " more", 2)], "doc_id long, text string, runs int")
    assert sorted(r.n_removed for r in drop_repeated_phrases(docs).collect()) == [50, 50, 50]
    alone = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in drop_repeated_phrases(alone).collect()] == [0, 0]
    assert drop_repeated_phrases(alone.limit(0)).collect() == []
