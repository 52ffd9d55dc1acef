"""Patterns with repeated parts against a plain walk over each key's events."""

import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.patterns import Pattern, match_chain


def named(*names):
    return F.col("name").isin(*names)


def walk(events, start, group, at_least, at_most, greedy, last, within):
    """One start's match by going through the later events one by one."""
    def in_time(k):
        wanted, at = 1, k
        while wanted < len(group):
            at += 1
            if at == len(events):
                return False
            wanted += events[at][2] in group[wanted]
        return within is None or events[at][1] - events[k][1] < within

    step, times, begun, first, final = 0, 0, None, None, None
    for k in range(start + 1, len(events)):
        number, _, name = events[k]
        open_ = at_most is None or times < at_most
        goes_on = open_ and name in group[step] and (step > 0 or within is None or in_time(k))
        ends = name in last and times >= at_least
        if ends and not (goes_on and (greedy or step)):
            return number, times, first, final
        if goes_on:
            begun = number if step == 0 else begun
            step += 1
            if step == len(group):
                step, times, first, final = 0, times + 1, begun if first is None else first, number
    return None


@pytest.mark.parametrize("count", [1, 4])
@pytest.mark.parametrize("group, at_least, at_most, greedy, within", [
    (["h", "c"], 0, None, True, 6), (["h", "c"], 1, 2, True, None), (["h"], 2, None, True, None), (["hx"], 0, 3, False, None),
    (["hx"], 1, None, True, None), (["h", "c", "h"], 0, 1, True, 9), (["c", "x"], 2, 2, True, None)])
def test_repeats_equal_a_walk(spark, count, group, at_least, at_most, greedy, within):
    rng = random.Random(len(group) + at_least)
    rows, clock = [], 0
    for number in range(600):
        clock += rng.randint(0, 3)
        rows.append((rng.choice([1, 1, 1, 2, 3]), number, clock, rng.choice("ssshhhcccxe-")))
    events = spark.createDataFrame(rows, "k int, id long, t long, name string").withColumn("t", F.timestamp_seconds("t"))
    inner = Pattern.begin("g0", named(*group[0]))
    for k, names in enumerate(group[1:], 1):
        inner = inner.followed_by(f"g{k}", named(*names))
    inner = inner.within(within) if within else inner
    pattern = Pattern.begin("s", named("s")).repeated(inner, at_least, at_most, greedy).followed_by("e", named("e", "x"))
    got = match_chain(events, pattern, "k", ["t", "id"], "id", "t", buckets=count).collect()
    expected = []
    for key in (1, 2, 3):
        own = [row[1:] for row in rows if row[0] == key]
        for k, (number, _, name) in enumerate(own):
            found = walk(own, k, group, at_least, at_most, greedy, "ex", within) if name == "s" else None
            if found:
                expected.append((key, number, *found))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected)) and expected


def test_whole_pattern_in_time(spark):
    events = spark.createDataFrame([(1, k, k, name) for k, name in enumerate("shsche")], "k int, id long, t long, name string")
    pattern = Pattern.begin("s", named("s")).repeated(Pattern.begin("h", named("h"))).followed_by("e", named("e")).within(4)
    got = match_chain(events.withColumn("t", F.timestamp_seconds("t")), pattern, "k", ["t", "id"], "id", "t").collect()
    assert list(map(tuple, got)) == [(1, 2, 5, 1, 4, 4)]


def test_refused_patterns(spark):
    start, loop = Pattern.begin("s", named("s")), Pattern.begin("h", named("h"))
    events = spark.createDataFrame([], "k int, id long, t timestamp, name string")
    with pytest.raises(ValueError):
        match_chain(events, start.repeated(loop), "k", ["t", "id"], "id", "t")
    with pytest.raises(ValueError):
        start.repeated(loop, 3, 2)
    assert match_chain(events, start.repeated(loop).followed_by("e", named("e")), "k", ["t", "id"], "id", "t").collect() == []
