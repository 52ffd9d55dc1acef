"""First later event whose value exceeds a query event's value (an iterative condition).

For every *query* event q of a key, find the first later *candidate* event c
of the same key with ``c.value > q.value``. No window function expresses
this, and gathering a key's events into one task does not scale for a hot
key. The search runs in three bounded phases:

1. Per (key, order bucket) a monotonic stack, scanned from the end, answers
   every query whose answer lies in its own bucket, and records the bucket's
   *staircase*: its candidates that are hotter than every earlier candidate
   of the bucket, in order.
2. Per key, over the small table of bucket maxima (one row per bucket), each
   bucket gets the staircase of later buckets: those whose maximum exceeds
   every bucket between.
3. An unanswered query takes the first later bucket on that list whose
   maximum exceeds its value, and in that bucket the first staircase entry
   that does; both are equi-joins plus an array search.

Groups in phases 1 and 2 hold at most one bucket, or one row per bucket.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import ORDER_BUCKET, with_order_buckets
from kestrel.session import checkpoint_root, ship_package

_PHASE1_SCHEMA = ("kind string, key long, bucket int, qid long, qvalue double, aid long, avalue double, "
                  "stairs array<struct<id:long,value:double>>, bmax double")


def _phase1(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["_o1", "_o2"], kind="mergesort")
    key = int(pdf["_key"].iloc[0])
    bucket = int(pdf[ORDER_BUCKET].iloc[0])
    ids = pdf["_id"].to_numpy()
    vals = pdf["_v"].to_numpy(dtype=float)
    is_q = pdf["_is_q"].to_numpy()
    is_c = pdf["_is_c"].to_numpy()
    # Stack of candidates after the current position: nearest on top, values rising downward.
    stack_vals: list[float] = []   # stored negated so that bisect works on an ascending list
    stack_ids: list[int] = []
    out = []
    for i in range(len(pdf) - 1, -1, -1):
        if is_q[i]:
            v = vals[i]
            # stack_vals holds -value from bottom (largest) to top (smallest value)...
            j = bisect.bisect_left(stack_vals, -v)  # entries with -value < -v, i.e. value > v
            if j > 0:
                k = j - 1  # nearest entry with value > v sits highest among them
                out.append(("answer", key, bucket, int(ids[i]), v, int(stack_ids[k]), -stack_vals[k], None, None))
            else:
                out.append(("open", key, bucket, int(ids[i]), v, None, None, None, None))
        if is_c[i]:
            v = vals[i]
            while stack_vals and -stack_vals[-1] <= v:
                stack_vals.pop()
                stack_ids.pop()
            stack_vals.append(-v)
            stack_ids.append(int(ids[i]))
    # Every bucket reports its staircase (empty when it has no candidate).
    stairs = [{"id": sid, "value": -sv} for sid, sv in zip(reversed(stack_ids), reversed(stack_vals))]
    out.append(("stairs", key, bucket, None, None, None, None, stairs,
                -stack_vals[0] if stack_vals else None))
    cols = ["kind", "key", "bucket", "qid", "qvalue", "aid", "avalue", "stairs", "bmax"]
    return pd.DataFrame(out, columns=cols)


def _phase2(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("bucket")
    buckets = pdf["bucket"].to_numpy()
    maxes = pdf["bmax"].to_numpy(dtype=float)  # NaN for buckets without candidates
    stack_b: list[int] = []
    stack_m: list[float] = []
    rows = []
    for i in range(len(pdf) - 1, -1, -1):
        rows.append((int(pdf["key"].iloc[0]), int(buckets[i]),
                     [{"bucket": b, "bmax": m} for b, m in zip(reversed(stack_b), reversed(stack_m))]))
        if np.isnan(maxes[i]):
            continue
        while stack_m and stack_m[-1] <= maxes[i]:
            stack_m.pop()
            stack_b.pop()
        stack_b.append(int(buckets[i]))
        stack_m.append(float(maxes[i]))
    return pd.DataFrame(rows, columns=["key", "bucket", "later"])


def first_greater_later(events: DataFrame, key: str, order: Sequence[str], id_col: str,
                        value_col: str, is_query: F.Column, is_candidate: F.Column,
                        buckets: int | None = None) -> DataFrame:
    """For each query event: key, query_id, query_value, answer_id, answer_value (null if none).

    ``order`` is two columns (a time or number, then a unique id). Null and
    NaN values never exceed anything and never ask.
    """
    ship_package(events.sparkSession)
    o1, o2 = order
    valid = F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col))
    base = events.select(
        F.col(key).cast("long").alias("_key"), F.col(o1).alias("_o1"), F.col(o2).alias("_o2"),
        F.col(id_col).cast("long").alias("_id"), F.col(value_col).cast("double").alias("_v"),
        (F.coalesce(is_query, F.lit(False)) & valid).alias("_is_q"),
        (F.coalesce(is_candidate, F.lit(False)) & valid).alias("_is_c"))
    base = base.where(F.col("_is_q") | F.col("_is_c"))
    bucketed = with_order_buckets(base, "_o1", buckets)
    # Phase 1 feeds three branches; materialize it so its Python pass runs once.
    checkpoint_root(events.sparkSession)
    p1 = bucketed.groupBy("_key", ORDER_BUCKET).applyInPandas(_phase1, _PHASE1_SCHEMA).checkpoint()
    answered = p1.where(F.col("kind") == "answer")
    open_q = p1.where(F.col("kind") == "open").select("key", "bucket", "qid", "qvalue")
    stairs = p1.where(F.col("kind") == "stairs").select("key", "bucket", "stairs", "bmax")
    later = stairs.select("key", "bucket", "bmax").groupBy("key").applyInPandas(
        _phase2, "key long, bucket int, later array<struct<bucket:int,bmax:double>>")
    hop = open_q.join(later, ["key", "bucket"]).select(
        "key", "qid", "qvalue",
        F.get(F.filter("later", lambda x: x["bmax"] > F.col("qvalue")), 0)["bucket"].alias("target"))
    target_stairs = stairs.select("key", F.col("bucket").alias("target"), "stairs")
    resolved = hop.join(target_stairs, ["key", "target"], "left").select(
        "key", "qid", "qvalue",
        F.get(F.filter("stairs", lambda x: x["value"] > F.col("qvalue")), 0).alias("hit"))
    resolved = resolved.select("key", "qid", "qvalue", F.col("hit.id").alias("aid"),
                               F.col("hit.value").alias("avalue"))
    out = answered.select("key", "qid", "qvalue", "aid", "avalue").unionByName(resolved)
    return out.select(F.col("key").alias(key), F.col("qid").alias("query_id"),
                      F.col("qvalue").alias("query_value"), F.col("aid").alias("answer_id"),
                      F.col("avalue").alias("answer_value"))
