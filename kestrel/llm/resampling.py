"""Draws documents so that they resemble a target collection, by importance weights on hashed phrases.

Every phrase falls into one of a fixed number of buckets. A bucket's gain says how much more often the
target has it, a document's weight adds up its phrases' gains, and a random number drawn by document id
turns the highest scores into a sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import fields, in_arrow, quoted, written

#: ASCII letters in lower case and digits make words with all characters beyond ASCII; the rest stands between.
_WORDS = bytes([ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)] + [*range(128, 256)])

#: Places that one counting job tries at once: as much as four halvings.
_CUTS = 15

#: Selected rows that one task puts in order.
_RANKED = 1_000_000


def _phrases(column: pa.Array, lengths: tuple[int, int], buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its number of words and the bucket of every phrase of the given numbers of words."""
    for text in column.cast(pa.large_binary()):
        words = text.as_buffer().to_pybytes().translate(_WORDS).split() if text.is_valid else []
        found = []
        for length in range(lengths[0], lengths[1] + 1):
            phrases = words if length == 1 else map(b" ".join, zip(*(words[k:] for k in range(length))))
            found.append(np.fromiter(map(crc32, phrases), np.int64) % buckets)
        yield len(words), np.concatenate(found)


def _count(batches, lengths, buckets):
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, found in _phrases(batch.column(0), lengths, buckets):
            if len(found) > buckets // 8:
                counts += np.bincount(found, minlength=buckets)
            else:
                np.add.at(counts, found, 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, text_col: str, lengths: tuple[int, int], buckets: int) -> np.ndarray:
    """How many phrases of all texts fall into each bucket; tasks add up their own before the shuffle."""
    found = in_arrow(texts.select(F.col(text_col).cast("string").alias("text")), partial(_count, lengths=lengths, buckets=buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much more often the target has a bucket, rounded down."""
    every, wanted = int(own.sum()) + len(own), int(target.sum()) + len(own)
    return np.array([math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(own.tolist(), target.tolist())], np.int64)


def _weigh(batches, lengths, gains):
    for batch in batches:
        at = batch.schema.get_field_index("text")
        found = [(words, len(phrases), int(gains[phrases].sum())) for words, phrases in _phrases(batch.column(at), lengths, len(gains))]
        totals = np.array(found, np.int64).reshape(-1, 3)
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), *map(pa.array, totals.T)], [*names, "n_words", "n_features", "weight"])


def _last_within(rows: DataFrame, value: Column, wanted: int) -> int:
    """The smallest number so that at least `wanted` values are as small or smaller, by counting again and again."""
    lo, hi = rows.agg(F.min(value), F.max(value)).first()
    while lo < hi:
        cuts = sorted({lo + (hi - lo) * k // (_CUTS + 1) for k in range(1, _CUTS + 1)})
        counts = rows.agg(*[F.count_if(value <= F.lit(cut)) for cut in cuts]).first()
        enough = [cut for cut, count in zip(cuts, counts) if count >= wanted]
        short = [cut for cut, count in zip(cuts, counts) if count < wanted]
        lo, hi = short[-1] + 1 if short else lo, enough[0] if enough else hi
    return lo


def _among_first(rows: DataFrame, order: list[Column], wanted: int) -> Column:
    """The condition that the first `wanted` rows meet in an order without equals."""
    taken, tied = F.lit(False), F.lit(True)
    for value in order:
        last = _last_within(rows.where(tied), value, wanted)
        before = tied & (value < last)
        wanted -= rows.where(before).count()
        taken, tied = taken | before, tied & (value == last)
    return taken | tied


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, lengths: tuple[int, int] = (1, 1),
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank, row): every document, with its rank where it was drawn.

    Of the documents with at least `least_words` words, `percent` in a hundred are drawn: those with the
    highest scores, ties to the smaller id, then to any of the equal rows. Ranks run from 1 in that order.
    Texts are read whole. Null and empty ones have no phrases and weigh 0; a null id stands before all
    others. Repeated rows are documents of their own. `row` holds the other columns of `docs`, whatever
    their names, but not the text. An empty table gives no rows; an empty target is allowed.
    """
    own, wanted = (bucket_counts(texts, text_col, lengths, buckets) for texts in (docs, target))
    row = [quoted(name) for name in docs.columns if name != text_col]
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.struct(*row).alias("row"), F.col(text_col).cast("string").alias("text"))
    weighed = in_arrow(source, partial(_weigh, lengths=lengths, gains=bucket_gains(own, wanted)),
                       fields(source, "text", "n_words long, n_features long, weight long"))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    chance = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = written(weighed.withColumns({"score": F.col("weight") + chance, "number": F.monotonically_increasing_id()}), "scores")

    usable = F.col("n_words") >= least_words
    size = scored.where(usable).count() * percent // 100
    out = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not size:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"), "row")
    order = [-F.col("score"), F.coalesce("id", F.lit(-(1 << 63))), F.col("number")]
    taken = usable & _among_first(scored.where(usable), order, size)
    rest = scored.where(~taken).select(*out, F.lit(None).cast("long").alias("rank"), "row")
    return _ranked(scored.where(taken), order, size).select(*out, "rank", "row").unionByName(rest)


def _ranked(rows: DataFrame, order: list[Column], size: int) -> DataFrame:
    """Number rows from 1: ranges of them are ordered alone, and start after the sizes of all earlier ones."""
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _RANKED)
    dealt = written(rows.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "drawn")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.withColumn("within", within).join(F.broadcast(sizes), "range").withColumn("rank", F.col("before") + F.col("within"))
