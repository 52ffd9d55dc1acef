"""The two-level ordered scans against a brute-force running aggregate."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators.ordered import Running, _materialize, default_bucket_count, neighbours, previous_value, running_aggregates
from kestrel.operators.windows import session_windows


def brute(rows, reverse, include_current):
    out = {}
    for key in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == key), key=lambda r: r[0], reverse=reverse)
        for i, (seq, _, v) in enumerate(mine):
            frame = [x[2] for x in mine[: i + 1 if include_current else i]]
            vals = [x for x in frame if x is not None]
            out[seq] = (max(vals) if vals else None, sum(vals) if vals else None, len(vals),
                        vals[0] if vals else None, vals[-1] if vals else None)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=60),
       st.booleans(), st.booleans(), st.integers(1, 6))
def test_running_aggregates_match_brute_force(spark, data, reverse, include_current, buckets):
    rows = [(i + 1, k, v) for i, (k, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = running_aggregates(df, ["k"], ["seq"], [
        Running("mx", "max", F.col("v")), Running("sm", "sum", F.col("v")), Running("n", "count", F.col("v")),
        Running("first", "first", F.col("v")), Running("last", "last", F.col("v"))],
        include_current=include_current, reverse=reverse, buckets=buckets)
    res = {r["seq"]: (r["mx"], r["sm"], r["n"], r["first"], r["last"]) for r in got.collect()}
    assert res == brute(rows, reverse, include_current)


def test_global_prefix_and_neighbours(spark):
    rnd = random.Random(5)
    rows = [(i, "k" if i % 3 else "hot", rnd.randint(0, 100)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    prefix = running_aggregates(df, [], ["seq"], [Running("wm", "max", F.col("v"))], include_current=False,
                                buckets=7)
    got = {r["seq"]: r["wm"] for r in prefix.collect()}
    running = None
    for seq, _, v in rows:
        assert got[seq] == running
        running = v if running is None else max(running, v)
    near = neighbours(df, ["k"], ["seq"], F.col("v"), 4, "prev", buckets=9)
    got = {r["seq"]: r["prev"] for r in near.collect()}
    for key in ("k", "hot"):
        mine = [r for r in rows if r[1] == key]
        for i, (seq, _, _) in enumerate(mine):
            assert got[seq] == [mine[j][2] for j in range(i - 1, max(-1, i - 5), -1)]


def test_scans_over_scanned_rows_count_buckets_by_real_size(spark, monkeypatch):
    asked, kind = [], type(spark.range(1))
    quantiles = kind.approxQuantile
    monkeypatch.setattr(kind, "approxQuantile", lambda df, name, cuts, error: asked.append(len(cuts)) or quantiles(df, name, cuts, error))
    spark.conf.set("spark.kestrel.order.bucketBytes", "6000")
    try:
        rows = spark.range(2000).selectExpr("id AS seq", "id % 7 AS k", "id * 10 + id % 3 AS timestamp")
        followed = previous_value(rows, ["k"], ["seq"], F.col("timestamp"), "before")
        got = session_windows(followed, ["k"], 69).groupBy("k", "session_start").count()
        sizes = sorted(row["count"] for row in got.collect())
    finally:
        spark.conf.unset("spark.kestrel.order.bucketBytes")
    times = {k: [i * 10 + i % 3 for i in range(k, 2000, 7)] for k in range(7)}
    cuts = {k: [0, *[i for i in range(1, len(t)) if t[i] - t[i - 1] > 69], len(t)] for k, t in times.items()}
    assert sizes == sorted(b - a for c in cuts.values() for a, b in zip(c, c[1:]))
    assert asked and max(asked) < 100


def test_stored_rows_of_a_join_get_buckets_by_their_real_size(spark):
    keyed, named = spark.range(2000).selectExpr("id", "id % 7 AS k"), spark.range(2000).selectExpr("id", "id AS v")
    spark.conf.set("spark.kestrel.order.bucketBytes", "10000")
    try:
        assert default_bucket_count(_materialize(keyed.join(named, "id"))) < 50
    finally:
        spark.conf.unset("spark.kestrel.order.bucketBytes")


def test_small_rows_of_unknown_size_run_as_a_plain_window(spark):
    keyed, named = spark.range(2000).selectExpr("id", "id % 7 AS k"), spark.range(2000).selectExpr("id", "id AS v")
    spark.conf.set("spark.kestrel.order.bucketBytes", "1000000")
    try:
        joined = keyed.join(named, "id").persist()  # not computed yet, so Spark guesses its size
        assert default_bucket_count(joined) > 1
        counted = running_aggregates(joined, ["k"], ["id"], [Running("n", "count", F.lit(1))])
        assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
        assert all(row.n == row.id // 7 + 1 for row in counted.collect())
    finally:
        spark.conf.unset("spark.kestrel.order.bucketBytes")
