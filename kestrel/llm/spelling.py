"""Groups the spelling variants of words: those one edit apart, each tied to a much more frequent form.

The vocabulary is sorted, so words with a common beginning stand together. An edit matrix holds three
cells of each row (one edit reaches no further), and words share the rows of their common beginning: a
row is worked out once for a range of words, and the range is left as soon as no cell is below two.

Two words one edit apart share the first half of their letters or the last. The vocabulary is therefore
dealt out by first halves, and by last halves with the words reversed, and each part is scanned alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import in_arrow, whole_partition, written

#: Words that one task compares with each other, and rows that one task gets, at most (about).
GROUP, TASK_ROWS = 50_000, 250_000

#: Words that are looked up in the sorted list at a time.
_AT_ONCE = 4096


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other letters stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(text.rlike("[A-Z]"), F.translate(text, upper, upper.lower())).otherwise(text)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words end to end, and each word's offset (the total last)."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int32)
    return letters, np.append(0, np.cumsum(lengths))


def common_beginnings(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word the number of first letters that it shares with the word before it; 0 for the first."""
    sizes = np.diff(offsets)
    both = np.minimum(sizes[1:], sizes[:-1])
    ends = np.cumsum(both)
    place = np.arange(both.sum()) - np.repeat(ends - both, both)
    differ = letters[np.repeat(offsets[1:-1], both) + place] != letters[np.repeat(offsets[:-2], both) + place]
    at = np.flatnonzero(differ)
    first = np.searchsorted(at, ends - both)
    found = np.append(at, len(differ))[first]
    return np.append(0, np.minimum(found - (ends - both), both))[:len(sizes)]


def near_words(words: pa.Array, shared: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (a, b) of places of words exactly one edit apart within a group.

    The words of a group are sorted and distinct, and have the first `shared` letters in common.
    """
    letters, offsets = _letters(words)
    sizes, begin = np.diff(offsets), offsets[:-1]
    letters = np.append(letters, -1)
    lcp = common_beginnings(letters, offsets)
    by_depth = np.argsort(lcp, kind="stable")
    depths = lcp[by_depth]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    stops = np.append(starts[1:], len(group))
    of = np.searchsorted(starts, np.arange(len(group)), "right") - 1

    def letter(word: np.ndarray, at: np.ndarray) -> np.ndarray:
        there = (at >= 0) & (at < sizes[word])
        return np.where(there, letters[np.where(there, begin[word] + at, -1)], -1)

    found = []
    for lo in range(0, len(group), _AT_ONCE):
        word = np.arange(lo, min(lo + _AT_ONCE, len(group)))
        first, last = starts[of[word]], stops[of[word]]
        alone = last - first > 1
        word, first, last = word[alone], first[alone], last[alone]
        # cells of the matrix row for the listed words' first `depth` letters: depth - 1, depth and depth + 1 of the word's own
        depth = shared[word].astype(np.int64)
        row = [np.ones(len(word), np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)]
        while len(word):
            ended = sizes[first] == depth  # at most the first word of a range ends here
            own = sizes[word] - depth
            edits = np.select([own == -1, own == 0, own == 1], row, 9)
            hit = ended & (edits == 1)
            found.append((word[hit], first[hit]))
            first = first + ended
            rest = first < last
            word, first, last, depth, row = word[rest], first[rest], last[rest], depth[rest], [cell[rest] for cell in row]
            word, first, last, depth, row = _branches(word, first, last, depth, row, by_depth, depths)
            given = letter(first, depth)
            left = np.minimum(row[0] + (letter(word, depth - 1) != given), row[1] + 1)
            middle = np.minimum(np.minimum(row[1] + (letter(word, depth) != given), row[2] + 1), left + 1)
            right = np.minimum(row[2] + (letter(word, depth + 1) != given), middle + 1)
            near = np.minimum(np.minimum(left, middle), right) <= 1
            word, first, last, depth = word[near], first[near], last[near], depth[near] + 1
            row = [cell[near].astype(np.int8) for cell in (left, middle, right)]
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *(pair[k] for pair in found)]) for k in (0, 1))


def _branches(word, first, last, depth, row, by_depth, depths):
    """Split every range of words, alike in their first `depth` letters, at each change of the next letter."""
    scale = np.int64(len(by_depth) + 1)
    places = depths * scale + by_depth  # in order, as by_depth is for each depth
    after = np.searchsorted(places, depth * scale + first, "right")
    count = np.searchsorted(places, depth * scale + last) - after + 1
    of = np.repeat(np.arange(len(word)), count)
    number = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    cuts = np.append(by_depth, 0)
    start = np.where(number == 0, first[of], cuts[after[of] + number - 1])
    stop = np.where(number == count[of] - 1, last[of], cuts[np.minimum(after[of] + number, len(by_depth))])
    return word[of], start, stop, depth[of], [cell[of] for cell in row]


def _scan(batches):
    table = whole_partition(batches)
    if table is None:
        return
    table = table.sort_by([(name, "ascending") for name in ("backwards", "longest", "low", "high", "spelled")])
    column = {name: table.column(name).combine_chunks() for name in table.column_names}
    words = column["spelled"]
    shared, part, longest = (column[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("shared", "part", "longest"))
    letters, offsets = _letters(words)
    new = common_beginnings(letters, offsets) < shared
    for name in ("backwards", "longest", "low", "high"):
        values = column[name].to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    a, b = near_words(words, shared, np.cumsum(new))
    sizes, crossing = np.diff(offsets), (column["low"].to_numpy() != column["high"].to_numpy())
    # words of two parts meet in a place of their own, and pairs of shorter words in that of their length
    keep = (np.maximum(sizes[a], sizes[b]) == longest[a]) & (~crossing[a] | (part[a] != part[b]))
    a, b = pa.array(a[keep]), pa.array(b[keep])
    yield from pa.table({"word": words.take(a), "near": words.take(b), "near_n": column["n"].take(b),
                         "backwards": column["backwards"].take(a)}).to_batches(max_chunksize=100_000)


def near_pairs(vocabulary: DataFrame, group: int = GROUP, task_rows: int = TASK_ROWS) -> DataFrame:
    """(word, near, near_n) for every two words of (word, n) exactly one edit apart, in both directions.

    Where more than `group` words share a half, they are cut into parts that meet two by two, so no task
    has to hold them all.
    """
    size = F.length("word")
    spelled = vocabulary.select("n", F.explode(F.array(
        *[F.struct(F.lit(int(backwards)).alias("backwards"), text.alias("spelled"), longest.alias("longest"),
                   (longest - F.floor(longest / 2) if backwards else F.floor(longest / 2)).cast("int").alias("shared"))
          for backwards, text in ((False, F.col("word")), (True, F.reverse("word"))) for longest in (size, size + 1)])).alias("at")).select("n", "at.*")
    keys = ["backwards", "longest", "half"]
    spelled = spelled.withColumn("half", F.expr("xxhash64(left(spelled, shared))"))
    large = spelled.groupBy(*keys).count().where(F.col("count") > group).select(*keys, F.ceil(F.col("count") / group).cast("int").alias("parts"))
    dealt = spelled.join(large, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("spelled", F.lit(1)), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    tasks = max(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * vocabulary.count() // task_rows)
    rows = dealt.repartition(tasks, *keys, "low", "high").select("backwards", "longest", "low", "high", "part", "shared", "spelled", "n")
    pairs = in_arrow(rows, _scan, "word string, near string, near_n long, backwards int")
    # pairs that share both halves are found both ways; the scan of first halves reports them
    half = F.floor(F.greatest(F.length("word"), F.length("near")) / 2).cast("int")
    word, near = (F.when(F.col("backwards") == 1, F.reverse(name)).otherwise(F.col(name)) for name in ("word", "near"))
    pairs = pairs.select(word.alias("word"), near.alias("near"), "near_n", "backwards")
    return pairs.where((F.col("backwards") == 0) | (F.left("word", half) != F.left("near", half))).drop("backwards")


def group_spellings(docs: DataFrame, text_col: str = "text", letters: str = "A-Za-zÀ-ÿ", least_length: int = 7,
                    least_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each word of the texts.

    Words are runs of `letters`, A-Z in lower case, with at least `least_length` letters and `least_count`
    occurrences `n`. `n_near` counts the words one edit away. The most frequent of them (the first in code
    point order among equals) is the word's `form` if it is `ratio` times as frequent; otherwise `form` is
    null. `root` ends the chain of forms. Null and empty texts have no words, texts and words of any length
    count whole, repeated rows count each time, and other columns are ignored. No words give no rows.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[{letters}]{{{least_length},}}"), F.lit(0))).alias("word"))
    vocabulary = written(runs.select(lower_ascii(F.col("word")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= least_count), "vocabulary")
    near = near_pairs(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    forms = written(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of all words that have a form: every round makes the known chains twice as long."""
    ahead = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = written(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        if ahead.where("moved").isEmpty():
            return ahead.drop("moved")
        ahead = ahead.drop("moved")
