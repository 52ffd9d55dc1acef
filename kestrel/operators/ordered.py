"""Skew-safe ordered scans: running aggregates, previous/next rows and k neighbours.

A per-key running aggregate written as ``Window.partitionBy(key).orderBy(seq)``
puts all rows of a key into one task, and an unkeyed one (a global running
maximum, which is what an exact watermark is) puts the whole table into one
task. Both fail once a hot key or the full table outgrows a task.

These helpers split the order axis into *order buckets*: contiguous ranges of
the order column with roughly equal row counts, found from approximate
quantiles and assigned with a binary search in the JVM. The scan then runs in
two levels:

1. inside each ``(key, bucket)`` group with an ordinary window function; no
   group holds more than one bucket's worth of rows, whatever the key skew;
2. across buckets on a small table with one summary row per ``(key, bucket)``,
   whose exclusive prefix is the *carry* each group starts from.

The carry is joined back on ``(key, bucket)``, the partitioning the window
already produced, so only the small side is shuffled again. Every aggregate
here is associative (max, min, sum, count, first and last non-null), which is
what makes the split exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from kestrel.session import written

ORDER_BUCKET = "_order_bucket"
_ORDER_KEY = "_order_key"
_KINDS = ("max", "min", "sum", "count", "first", "last")
_UNORDERED = ("max", "min", "count")  # a sum of doubles depends on the order


# Session settings: a fixed bucket count, or the target input bytes per bucket.
BUCKETS_CONF = "spark.kestrel.order.buckets"
BUCKET_BYTES_CONF = "spark.kestrel.order.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 * 1024 * 1024

# Spark's estimate for sources of unknown size is far above this.
UNKNOWN_BYTES = 1 << 56


def default_bucket_count(df: DataFrame, parts: int = 1) -> int:
    """How many order buckets a scan over ``df`` uses, or how many ``parts`` of buckets.

    ``spark.kestrel.order.buckets`` fixes the count. Otherwise there is one for every
    ``spark.kestrel.order.bucketBytes`` (128 MiB by default) of the tables that ``df``
    comes from, so buckets don't grow with the data. Small inputs get one bucket and run
    as a plain window. Where Spark doesn't know a size, every shuffle partition gets one.
    For rows kept from a join, Spark's size can be far too large; the scans store their
    input first and count buckets by its real size.
    """
    conf = df.sparkSession.conf
    fixed = conf.get(BUCKETS_CONF, None)
    if fixed:
        return max(1, int(fixed))
    target = int(conf.get(BUCKET_BYTES_CONF, str(DEFAULT_BUCKET_BYTES))) // parts
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(leaves.apply(k).stats().sizeInBytes())) for k in range(leaves.size()))
    if size >= UNKNOWN_BYTES:
        return max(1, int(conf.get("spark.sql.shuffle.partitions")))
    return max(1, math.ceil(size / max(1, target)))


def _numeric_order_key(df: DataFrame, order_col: str) -> Column:
    dtype = df.schema[order_col].dataType
    c = F.col(order_col)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, NumericType):
        return c.cast("double")
    raise TypeError(f"order column {order_col} must be numeric or a timestamp, not {dtype}")


def with_order_buckets(df: DataFrame, order_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``ORDER_BUCKET``: contiguous, roughly equal-count ranges of ``order_col``.

    Rows with equal ``order_col`` always share a bucket, and a larger order
    value never lands in a smaller bucket, so bucket order refines row order.
    Runs one quantile job over the order column only.
    """
    from pyspark.ml.feature import Bucketizer

    n = buckets or default_bucket_count(df)
    keyed = df.withColumn(_ORDER_KEY, _numeric_order_key(df, order_col))
    splits: list[float] = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        quantiles = keyed.approxQuantile(_ORDER_KEY, probs, 1.0 / (4 * n))
        splits = sorted({q for q in quantiles if q is not None and math.isfinite(q)})
    if not splits:
        return keyed.drop(_ORDER_KEY).withColumn(ORDER_BUCKET, F.lit(0))
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol=_ORDER_KEY,
                            outputCol=ORDER_BUCKET, handleInvalid="keep")
    return (bucketizer.transform(keyed)
            .withColumn(ORDER_BUCKET, F.col(ORDER_BUCKET).cast("int"))
            .drop(_ORDER_KEY))


def _materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once as a table in the work folder and read it back.

    A two-level scan reads its input three times (quantiles, the bucket
    windows, the bucket totals), and the branches prune columns differently,
    so Spark cannot share their shuffles. Storing it once means the
    upstream work (scanning and parsing raw lines) runs once, later reads
    touch only the needed columns, and lineage is cut for recovery. The size
    of a stored table is also known, while that of joined rows is a guess
    that can be off by any factor.
    """
    return written(df, "ordered-scan")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``name`` = ``kind`` of ``expr`` over the frame.

    ``kind`` is one of max, min, sum, count (non-null values), first or last
    (first/last non-null value in scan order). Pack nullable fields into a
    struct to carry them through first/last.
    """

    name: str
    kind: str
    expr: Column

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def _in_bucket(kind: str, c: Column) -> Column:
    return {
        "max": F.max(c), "min": F.min(c), "sum": F.sum(c), "count": F.count(c),
        "first": F.first(c, ignorenulls=True), "last": F.last(c, ignorenulls=True),
    }[kind]


def _carry(kind: str, c: Column) -> Column:
    return {
        "max": F.max(c), "min": F.min(c), "sum": F.sum(c), "count": F.sum(c),
        "first": F.first(c, ignorenulls=True), "last": F.last(c, ignorenulls=True),
    }[kind]


def _single(kind: str, c: Column) -> Column:
    """The aggregate of one row holding ``c``."""
    if kind == "count":
        return F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return c


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, inner)
    if kind == "min":
        return F.least(carry, inner)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    if kind == "sum":
        return F.when(carry.isNull(), inner).when(inner.isNull(), carry).otherwise(carry + inner)
    if kind == "first":
        return F.coalesce(carry, inner)
    return F.coalesce(inner, carry)


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       specs: Sequence[Running], include_current: bool = True,
                       reverse: bool = False, buckets: int | None = None) -> DataFrame:
    """Per-key running aggregates in ``order``, computed without per-key tasks.

    For every row, each spec aggregates the rows of the same key that come
    before it in ``order`` (and the row itself when ``include_current``).
    With ``reverse`` the scan runs from the end, so "before" means "after".
    ``order`` must be unique within a key and never null, and keys must not
    be null. An empty ``keys`` scans the whole table in one global order.
    """
    keys, order = list(keys), list(order)
    if not order:
        raise ValueError("running_aggregates needs an order")
    if any(k in (ORDER_BUCKET,) for k in keys + order):
        raise ValueError("reserved column name")
    n = buckets or default_bucket_count(df)
    if n == 1:
        return _running_single(df, keys, order, specs, include_current, reverse)
    stored = _materialize(df)
    n = buckets or default_bucket_count(stored)
    if n == 1:  # the size of the rows wasn't known before
        return _running_single(stored, keys, order, specs, include_current, reverse)
    bucketed = with_order_buckets(stored, order[0], n)

    sort_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    end = 0 if include_current else -1
    w_in = (Window.partitionBy(*keys, ORDER_BUCKET).orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, end))
    inner_names = [f"_in_{i}" for i in range(len(specs))]
    value_names = [f"_val_{i}" for i in range(len(specs))]
    staged = bucketed.select("*", *[s.expr.alias(v) for s, v in zip(specs, value_names)])
    windowed = staged.select(
        "*", *[_in_bucket(s.kind, F.col(v)).over(w_in).alias(n)
               for s, v, n in zip(specs, value_names, inner_names)])

    total_names = [f"_tot_{i}" for i in range(len(specs))]
    if all(s.kind in _UNORDERED for s in specs):
        # These need no order: partial totals are combined before the shuffle, without a sort.
        totals = staged.groupBy(*keys, ORDER_BUCKET).agg(
            *[_in_bucket(s.kind, F.col(v)).alias(t) for s, v, t in zip(specs, value_names, total_names)])
    else:
        # Bucket totals come from the window's own running values at each bucket's
        # last row (plus that row itself for exclusive frames), so this branch
        # shares the window's shuffle instead of scanning the input again.
        ordering = F.struct(*[F.col(c) for c in order])
        pick = F.min_by if reverse else F.max_by
        at_end = pick(F.struct(*[F.col(n).alias(n) for n in inner_names],
                               *[F.col(v).alias(v) for v in value_names]), ordering).alias("_end")
        ends = windowed.groupBy(*keys, ORDER_BUCKET).agg(at_end)
        totals = ends.select(*keys, ORDER_BUCKET, *[
            (F.col(f"_end.{n}") if include_current else _combine(s.kind, F.col(f"_end.{n}"), _single(s.kind, F.col(f"_end.{v}"))))
            .alias(t) for s, n, v, t in zip(specs, inner_names, value_names, total_names)])
    bucket_sort = F.col(ORDER_BUCKET).desc() if reverse else F.col(ORDER_BUCKET).asc()
    w_carry = Window.orderBy(bucket_sort) if not keys else \
        Window.partitionBy(*keys).orderBy(bucket_sort)
    w_carry = w_carry.rowsBetween(Window.unboundedPreceding, -1)
    carry_names = [f"_carry_{i}" for i in range(len(specs))]
    carry = totals.select(*keys, ORDER_BUCKET, *[
        _carry(s.kind, F.col(t)).over(w_carry).alias(c)
        for s, t, c in zip(specs, total_names, carry_names)])
    if not keys:
        # One row per bucket: bounded by the bucket count, never by the data.
        carry = F.broadcast(carry)
    joined = windowed.join(carry, on=[*keys, ORDER_BUCKET], how="inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(s.kind, F.col(c), F.col(n)).alias(s.name)
          for s, c, n in zip(specs, carry_names, inner_names)])
    return out


def _running_single(df: DataFrame, keys: list[str], order: list[str], specs: Sequence[Running],
                    include_current: bool, reverse: bool) -> DataFrame:
    """The one-bucket case: an ordinary running window (input known to be small)."""
    sort_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(*sort_cols)
    w = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    cols = [_in_bucket(s.kind, s.expr).over(w) for s in specs]
    cols = [F.coalesce(c, F.lit(0)) if s.kind == "count" else c for s, c in zip(specs, cols)]
    return df.select(*[F.col(c) for c in df.columns], *[c.alias(s.name) for s, c in zip(specs, cols)])


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                   name: str, buckets: int | None = None) -> DataFrame:
    """``name`` = ``value`` of the previous row of the same key (lag 1); null for the first.

    ``value`` must be non-null on every row; wrap nullable fields in a struct.
    """
    return running_aggregates(df, keys, order, [Running(name, "last", value)],
                              include_current=False, buckets=buckets)


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               name: str, buckets: int | None = None) -> DataFrame:
    """``name`` = ``value`` of the next row of the same key (lead 1); null for the last."""
    return running_aggregates(df, keys, order, [Running(name, "last", value)],
                              include_current=False, reverse=True, buckets=buckets)


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               k: int, name: str, direction: str = "previous",
               buckets: int | None = None) -> DataFrame:
    """``name`` = array of up to ``k`` nearest earlier (or later) values, nearest first.

    Rows near the start of a bucket take the missing neighbours from the
    first/last ``k`` rows of the nearest non-empty buckets of the same key,
    which are collected as arrays of at most ``k`` elements each, so nothing
    unbounded is ever gathered.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    keys, order = list(keys), list(order)
    reverse = direction == "next"
    n = buckets or default_bucket_count(df)
    if n == 1:
        sort_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
        w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(*sort_cols)
        near = F.array(*[F.lag(value, j).over(w) for j in range(1, k + 1)])
        return df.select(*[F.col(c) for c in df.columns],
                         F.filter(near, lambda x: x.isNotNull()).alias(name))
    bucketed = with_order_buckets(_materialize(df), order[0], buckets)
    sort_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys, ORDER_BUCKET).orderBy(*sort_cols)
    staged = bucketed.withColumn("_nb_val", value).withColumn("_nb_rn", F.row_number().over(w))
    # Nearest-first neighbours inside the bucket.
    inner = F.array(*[F.lag("_nb_val", j).over(w) for j in range(1, k + 1)])
    staged = staged.withColumn("_nb_inner", F.filter(inner, lambda x: x.isNotNull()))
    # The last k rows of each (key, bucket), latest first, as the carry source.
    tail = (staged.withColumn("_nb_cnt", F.count(F.lit(1)).over(
                Window.partitionBy(*keys, ORDER_BUCKET)))
            .where(F.col("_nb_rn") > F.col("_nb_cnt") - k)
            .groupBy(*keys, ORDER_BUCKET)
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_nb_rn"), F.col("_nb_val"))),
                              asc=False).alias("_nb_tail")))
    bucket_sort = F.col(ORDER_BUCKET).desc() if reverse else F.col(ORDER_BUCKET).asc()
    w_carry = (Window.partitionBy(*keys).orderBy(bucket_sort) if keys
               else Window.orderBy(bucket_sort)).rowsBetween(-k, -1)
    carry = tail.select(
        *keys, ORDER_BUCKET,
        F.collect_list("_nb_tail").over(w_carry).alias("_nb_prev_tails"))
    # Preceding buckets come oldest first in the frame; flatten nearest first.
    carry = carry.select(
        *keys, ORDER_BUCKET,
        F.transform(F.flatten(F.reverse(F.col("_nb_prev_tails"))),
                    lambda s: s["_nb_val"]).alias("_nb_carry"))
    if not keys:
        carry = F.broadcast(carry)
    joined = staged.join(carry, on=[*keys, ORDER_BUCKET], how="inner")
    merged = F.slice(F.concat(F.col("_nb_inner"), F.col("_nb_carry")), 1, k)
    return joined.select(*[F.col(c) for c in df.columns], merged.alias(name))


def numbered(rows: DataFrame, order: list[str], name: str, after: int = 0) -> DataFrame:
    """Add ``name``: ``after`` + 1, 2, 3, ... in an order without equals.

    Ranges of the order are numbered apart and start after the sizes of the earlier ones, so no task gets all rows.
    """
    ranges = _materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranges.withColumn("_within", within).join(F.broadcast(sizes), "_range")
    return placed.withColumn(name, F.col("_before") + F.col("_within") + F.lit(after)).drop("_range", "_before", "_within")
