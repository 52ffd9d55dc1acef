import collections
import random
import re

import pytest

from kestrel.llm.spelling import group_spellings, near_pairs


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


def made_up_words(count, letters, longest, seed):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(count)}
    return sorted(words | {"a" * 300, "a" * 301, "a" * 300 + "b", "é" * 7, "é" * 8})


@pytest.mark.parametrize("group", [2, 7, 50_000])
def test_near_pairs_are_all_words_one_edit_apart(spark, group):
    words = made_up_words(400, "abé", 7, 3)
    found = near_pairs(spark.createDataFrame([(word, k) for k, word in enumerate(words)], "word string, n long"), group).collect()
    expected = sorted((a, b, k) for a in words for k, b in enumerate(words) if one_edit(a, b))
    assert sorted(map(tuple, found)) == expected


def test_forms_are_much_more_frequent_and_roots_end_their_chain(spark):
    counts = {"colours": 2, "colourss": 20, "colouresss": 2, "coloursss": 400, "Éclaires": 3, "éclaires": 30, "plainly": 9, "plainlyy": 10}
    texts = [" ".join(word.upper() if k % 2 and word.isascii() else word for k in range(n)) for word, n in counts.items()]
    rows = [(text, 1) for text in texts] + [(None, 2), ("", 3), ("-- 12", 3), ("short once " + "x" * 70_000, 4)]
    got = {row.word: row for row in group_spellings(spark.createDataFrame(rows, "text string, word int")).collect()}
    seen = collections.Counter(word for text, _ in rows if text for word in re.findall("[a-zÀ-ÿ]{7,}", text.translate(
        {code: code + 32 for code in range(65, 91)})))
    assert {word: row.n for word, row in got.items()} == {word: n for word, n in seen.items() if n > 1}
    assert (got["colours"].form, got["colours"].form_n, got["colours"].root) == ("colourss", 20, "coloursss")
    assert (got["éclaires"].form, got["Éclaires"].form) == (None, "éclaires")
    assert (got["plainly"].form, got["plainly"].n_near, got["plainly"].root) == (None, 1, "plainly")


def test_no_words_no_rows(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []
