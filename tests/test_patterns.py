import datetime as dt

from pyspark.sql import functions as F

from kestrel.operators import patterns as P
from kestrel.operators.next_greater import first_greater_later

T0 = dt.datetime(2020, 7, 5, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """Made-up device events: (event_id, device_id, seconds after T0, name, kind, temp)."""
    return spark.createDataFrame(
        [(i, d, T0 + dt.timedelta(seconds=s), n, k, t) for i, d, s, n, k, t in rows],
        "event_id long, device_id long, event_ts timestamp, name string, kind string, temp double")


ORDER = ("event_ts", "event_id")


def test_contiguity_on_a_c_b1_b2(spark, buckets):
    ev = events(spark, [(1, 7, 1, "a", "base", 1.0), (2, 7, 2, "c", "base", 1.0),
                        (3, 7, 3, "b", "base", 1.0), (4, 7, 4, "b", "base", 1.0)])
    a, b = F.col("name") == "a", F.col("name") == "b"
    strict = P.match_chain(ev, P.Pattern.begin("a", a).next("b", b), "device_id", ORDER, "event_id", "event_ts")
    relaxed = P.match_chain(ev, P.Pattern.begin("a", a).followed_by("b", b), "device_id", ORDER, "event_id",
                            "event_ts")
    every = P.followed_by_any(ev, "device_id", "event_id", "event_ts", a, b, 3600)
    assert strict.count() == 0
    assert [(r["a_id"], r["b_id"]) for r in relaxed.collect()] == [(1, 3)]
    assert sorted((r["a_id"], r["b_id"]) for r in every.collect()) == [(1, 3), (1, 4)]


def test_not_followed_by_and_within(spark, buckets):
    ev = events(spark, [(1, 1, 0, "start", "base", 1.0), (2, 1, 10, "fault", "base", 1.0),
                        (3, 1, 20, "start", "base", 1.0), (4, 1, 30, "end", "base", 1.0),
                        (5, 2, 0, "start", "base", 1.0), (6, 2, 900, "end", "base", 1.0)])
    def named(n):
        return F.col("name") == n

    p = P.Pattern.begin("s", named("start")).not_followed_by("f", named("fault")).followed_by("e", named("end"))
    got = sorted((r["s_id"], r["e_id"]) for r in P.match_chain(ev, p, "device_id", ORDER, "event_id",
                                                               "event_ts").collect())
    assert got == [(3, 4), (5, 6)]
    timed = P.match_chain(ev, p.within(600), "device_id", ORDER, "event_id", "event_ts")
    assert sorted(r["s_id"] for r in timed.collect()) == [3]


def test_pattern_rules_are_enforced():
    import pytest

    with pytest.raises(ValueError):
        P.Pattern.begin("a", F.lit(True)).not_followed_by("b", F.lit(True)).validate()


def test_times_and_loops(spark, buckets):
    ev = events(spark, [(1, 1, 0, "start", "base", 1.0), (2, 1, 1, "heat", "base", 1.0),
                        (3, 1, 2, "idle", "base", 1.0), (4, 1, 3, "heat", "base", 1.0),
                        (5, 1, 4, "cool", "base", 1.0), (6, 1, 70, "heat", "base", 1.0)])
    runs = P.times_within(ev, "device_id", ORDER, "event_id", "event_ts", F.col("name") == "heat", 2, 4, 60)
    assert sorted((r["first_id"], r["last_id"], r["events"]) for r in runs.collect()) == [(2, 4, 2)]
    loops = P.loop_until(ev, "device_id", ORDER, "event_id", F.col("name") == "start",
                         F.col("name") == "heat", F.col("name") == "cool")
    r = loops.first()
    assert (r["start_id"], r["loop_count"], r["loop_offset"], r["until_id"]) == (1, 2, 0, 5)


def test_first_greater_later_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(1, 400):
        name = rnd.choice(["start", "heat", "heat", "idle"])
        temp = rnd.choice([None, float("nan")] + [float(x) for x in range(10)] * 5)
        rows.append((i, rnd.choice([1, 2]), i, name, "base", temp))
    ev = events(spark, rows)
    got = {r["query_id"]: r["answer_id"] for r in first_greater_later(
        ev, "device_id", ORDER, "event_id", "temp", F.col("name") == "start", F.col("name") == "heat",
        buckets=5).collect()}
    want = {}
    for i, d, _, n, _, t in rows:
        if n != "start" or t is None or t != t:
            continue
        want[i] = next((j for j, d2, _, n2, _, t2 in rows
                        if j > i and d2 == d and n2 == "heat" and t2 is not None and t2 == t2 and t2 > t), None)
    assert got == want
