import hashlib
import random

import pytest

from kestrel.llm.suffix_dedup import drop_repeated_strings


def brute_force(docs, length):
    """docs: (doc_id, text) with distinct ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def result(spark, docs, length):
    rows = drop_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string"), length=length).collect()
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(20, 90))) for _ in range(12)]
    docs = [(i, "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdé ", k=rng.randint(1, 40)))
                        for _ in range(rng.randint(0, 6)))) for i in range(150)]
    docs += [(200 + i, passages[0] + passages[1]) for i in range(100)]  # a large group of copies
    docs += [(400, None), (401, ""), (402, "ab" * 500), (403, "a" * 700)]
    assert result(spark, docs, 30) == brute_force(docs, 30)


def test_odd_rows(spark):
    text = "one and the same text, " * 3
    rows = drop_repeated_strings(
        spark.createDataFrame([(None, text, "x"), (1, text, None), (1, text, "y"), (2, text + "!", "z")],
                              "doc_id long, text string, id string"), length=30).collect()
    removed = sorted((r.doc_id is not None, r.doc_id, r.n_removed) for r in rows)
    inner = len(text) - 23  # each text repeats itself after 23 bytes
    assert [r[2] for r in removed] == [inner, len(text), len(text), len(text)]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_strings(none).collect() == []
