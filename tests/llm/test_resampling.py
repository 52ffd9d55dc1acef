import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from kestrel.llm.resampling import resample

KINDS = "doc_id long, text string, score string, row int"


def phrases(text, lengths):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in range(lengths[0], lengths[1] + 1) for k in range(len(words) - n + 1)]


def expected(docs, target, percent, lengths, buckets):
    def bucket(phrase):
        return zlib.crc32(phrase.encode()) % buckets

    own, wanted = (collections.Counter(bucket(phrase) for text in texts for phrase in phrases(text, lengths)[1])
                   for texts in ([row[1] for row in docs], target))
    total, target_total = sum(own.values()), sum(wanted.values())
    rows, pool = [], []
    for doc_id, text, *_ in docs:
        words, found = phrases(text, lengths)
        weight = sum(math.floor(1000 * math.log((wanted[bucket(phrase)] + 1) * (total + buckets)
                                                / ((own[bucket(phrase)] + 1) * (target_total + buckets)))) for phrase in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
        if len(words) >= 20:
            pool.append(rows[-1])
    pool.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(pool[:len(pool) * percent // 100], 1):
        row[4] = rank
    return sorted(map(str, rows))


@pytest.mark.parametrize("percent, lengths", [(10, (1, 1)), (37, (1, 2)), (100, (2, 2)), (0, (1, 1))])
def test_draws_the_highest_scores(spark, percent, lengths):
    rng = random.Random(1)
    docs = [(k, " ".join(rng.choices(["Alpha", "beta,", "élan", "x-y", "42", "中字"], k=rng.randint(0, 60))), "clash", k) for k in range(300)]
    docs += [docs[5]] * 40 + [(900, None, None, 0), (901, "", None, 0), (None, "word " * 30, None, 0), (902, "beta " * 50_000, None, 0)]
    target = ["beta élan beta", None, "", "zeta 42"]
    got = resample(spark.createDataFrame(docs, KINDS), spark.createDataFrame([(text,) for text in target], "text string"),
                   percent=percent, lengths=lengths, buckets=50)
    assert sorted(str([row.doc_id, row.n_features, row.weight, row.score, row.rank]) for row in got.collect()) == expected(
        docs, target, percent, lengths, 50)
    assert got.where("doc_id = 7").first().row.score == "clash"


def test_empty_tables(spark):
    none = spark.createDataFrame([], KINDS)
    assert resample(none, none).collect() == []
    assert resample(spark.createDataFrame([(1, "a " * 20, "", 1)], KINDS), none, percent=100).first()["rank"] == 1
