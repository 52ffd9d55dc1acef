"""Event-pattern matching over keyed, ordered events.

A pattern is a sequence of named steps, each a Boolean condition on an event,
linked by a contiguity:

* ``next``: the step must be the very next event of the key (strict);
* ``followed_by``: the first later event satisfying the step (skipping others);
* ``not_next`` / ``not_followed_by``: negative steps; the next event must not
  match, or no matching event may occur before the following positive step;
* ``within``: the whole match must span less than a duration;
* ``repeated``: a step or a group of steps again and again, at least and at most so often.

Every event satisfying the first step starts its own match, so matches may
overlap. Matching never gathers a key's events into one task: one reverse
ordered scan (see :mod:`kestrel.operators.ordered`) gives every event its
next event and, for every step condition, the first later event that meets it;
a chain then advances step by step with equi-joins on the event id.

Other loop quantifiers (``times``, ``one_or_more ... until``, optional greedy
loops) and "every combination" (``followed_by_any``) have their own
operators below, built from running counts, index joins and time-bucketed
band joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.automata import Part, match_repeats
from kestrel.operators.joins import interval_join
from kestrel.operators.ordered import Running, neighbours, running_aggregates

@dataclass(frozen=True)
class Step:
    name: str
    cond: Column
    contiguity: str
    group: Pattern | None = None
    at_least: int = 1
    at_most: int | None = 1
    greedy: bool = True


@dataclass
class Pattern:
    """A chain of named steps; build with ``Pattern.begin(...)`` and the step methods."""

    steps: list[Step] = field(default_factory=list)
    within_seconds: float | None = None

    @staticmethod
    def begin(name: str, cond: Column) -> Pattern:
        return Pattern([Step(name, cond, "begin")])

    def _add(self, name: str, cond: Column, contiguity: str) -> Pattern:
        if any(s.name == name for s in self.steps):
            raise ValueError(f"duplicate step name {name!r}")
        return Pattern([*self.steps, Step(name, cond, contiguity)], self.within_seconds)

    def next(self, name: str, cond: Column) -> Pattern:
        return self._add(name, cond, "next")

    def followed_by(self, name: str, cond: Column) -> Pattern:
        return self._add(name, cond, "followed_by")

    def not_next(self, name: str, cond: Column) -> Pattern:
        return self._add(name, cond, "not_next")

    def not_followed_by(self, name: str, cond: Column) -> Pattern:
        return self._add(name, cond, "not_followed_by")

    def followed_by_group(self, group: Pattern) -> Pattern:
        """Use a sub-pattern as one step: its first step follows (relaxed), the rest keep theirs.

        Only the whole pattern can have a time limit; a group with one of its own is refused.
        """
        if group.within_seconds is not None:
            raise ValueError("a group cannot have its own time limit")
        first, *rest = group.steps
        out = self._add(first.name, first.cond, "followed_by")
        for st in rest:
            out = out._add(st.name, st.cond, st.contiguity)
        return out

    def repeated(self, group: Pattern, at_least: int = 0, at_most: int | None = None, greedy: bool = True) -> Pattern:
        """The steps of ``group``, in order with other events between, ``at_least`` to ``at_most`` times.

        Where an event could go on with the repetitions or meet the next step, a greedy part goes on. An
        unfinished repetition is given up when the next step comes. With a time limit, the group begins
        only where all of it follows in time.
        """
        first = group.steps[0]
        if any(step.contiguity not in ("begin", "followed_by") for step in group.steps):
            raise ValueError("the steps of a repeated group follow each other with other events between")
        if at_least < 0 or at_most is not None and at_most < max(at_least, 1):
            raise ValueError("a part repeats at_least to at_most times")
        return Pattern([*self.steps, Step(first.name, first.cond, "repeated", group, at_least, at_most, greedy)], self.within_seconds)

    def within(self, seconds: float) -> Pattern:
        return Pattern(list(self.steps), seconds)

    def validate(self) -> None:
        """The rules every pattern obeys: starts with begin, never ends with not_followed_by."""
        if not self.steps or self.steps[0].contiguity != "begin":
            raise ValueError("a pattern starts with begin")
        if any(s.contiguity == "begin" for s in self.steps[1:]):
            raise ValueError("begin may only be the first step")
        if self.steps[-1].contiguity == "not_followed_by":
            raise ValueError("a pattern cannot end with not_followed_by")
        for a, b in zip(self.steps, self.steps[1:]):
            if a.contiguity.startswith("not_") and b.contiguity.startswith("not_"):
                raise ValueError("two negative steps in a row are not supported")


def _event_struct(order: Sequence[str], id_col: str, time_col: str, flags: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                    F.col(id_col).alias("id"), F.col(time_col).alias("t"),
                    *[F.col(f).alias(f) for f in flags])


def _order_of(s: Column, order: Sequence[str]) -> Column:
    return F.struct(*[s[f"o{i}"] for i in range(len(order))])


def match_chain(events: DataFrame, pattern: Pattern, key: str, order: Sequence[str],
                id_col: str, time_col: str, buckets: int | None = None) -> DataFrame:
    """One row per complete match: ``key``, ``<step>_id`` for every positive step, first_time,
    last_time. ``order`` must be unique within a key (for example (time, id)).

    A pattern with a repeated part gives the id of its first and last step, ``repeats``, and ``first_id`` and
    ``last_id`` of the repetitions instead, see :func:`kestrel.operators.automata.match_repeats`."""
    pattern.validate()
    if any(step.contiguity == "repeated" for step in pattern.steps):
        return _match_repeated(events, pattern, key, order, id_col, time_col, buckets)
    order = list(order)
    steps = pattern.steps
    flags = [f"_c{i}" for i in range(len(steps))]
    flagged = events.select(key, *order, *([id_col] if id_col not in order else []),
                            *([time_col] if time_col not in order + [id_col] else []),
                            *[F.coalesce(s.cond, F.lit(False)).alias(f) for s, f in zip(steps, flags)])
    ev = _event_struct(order, id_col, time_col, flags)
    specs = [Running("_nx", "last", ev)]
    for i, s in enumerate(steps[1:], start=1):
        if s.contiguity in ("followed_by", "not_followed_by"):
            specs.append(Running(f"_f{i}", "last", F.when(F.col(flags[i]), ev)))
    lookup = running_aggregates(flagged, [key], order, specs, include_current=False, reverse=True,
                                buckets=buckets)
    lookup_cols = [sp.name for sp in specs]
    table = lookup.select(F.col(key).alias("_lk_key"), F.col(id_col).alias("_lk_id"), *lookup_cols)

    cur = lookup.where(F.col(flags[0])).select(
        F.col(key).alias("_key"), ev.alias("_cur"), *lookup_cols)
    cur = cur.withColumn(f"{steps[0].name}_id", F.col("_cur.id")).withColumn("first_time", F.col("_cur.t"))
    have_lookups = True
    pending_neg: str | None = None
    positive = [steps[0].name]
    for i, s in enumerate(steps[1:], start=1):
        if not have_lookups:
            cur = cur.join(table, (cur["_key"] == table["_lk_key"]) & (cur["_cur"]["id"] == table["_lk_id"])) \
                .drop("_lk_key", "_lk_id")
            have_lookups = True
        if s.contiguity == "next":
            cur = cur.where(F.col("_nx").isNotNull() & F.col(f"_nx.{flags[i]}")).withColumn("_cur", F.col("_nx"))
        elif s.contiguity == "followed_by":
            cur = cur.where(F.col(f"_f{i}").isNotNull()).withColumn("_cur", F.col(f"_f{i}"))
        elif s.contiguity == "not_next":
            cur = cur.where(F.col("_nx").isNotNull() & ~F.col(f"_nx.{flags[i]}"))
            continue
        else:  # not_followed_by: remember the first forbidden event after the current one
            cur = cur.withColumn("_neg", F.col(f"_f{i}"))
            pending_neg = "_neg"
            continue
        if pending_neg:
            cur = cur.where(F.col(pending_neg).isNull()
                            | (_order_of(F.col(pending_neg), order) > _order_of(F.col("_cur"), order)))
            cur = cur.drop(pending_neg)
            pending_neg = None
        cur = cur.drop(*lookup_cols).withColumn(f"{s.name}_id", F.col("_cur.id"))
        positive.append(s.name)
        have_lookups = False
    cur = cur.withColumn("last_time", F.col("_cur.t"))
    if pattern.within_seconds is not None:
        span = F.unix_micros(F.col("last_time")) - F.unix_micros(F.col("first_time"))
        cur = cur.where(span < F.lit(int(pattern.within_seconds * 1_000_000)))
    return cur.select(F.col("_key").alias(key), *[f"{n}_id" for n in positive], "first_time", "last_time")


def _match_repeated(events: DataFrame, pattern: Pattern, key: str, order: Sequence[str], id_col: str, time_col: str,
                    buckets: int | None) -> DataFrame:
    conditions, parts = [pattern.steps[0].cond], []
    for k, step in enumerate(pattern.steps[1:]):
        if step.contiguity not in ("followed_by", "repeated"):
            raise ValueError("beside a repeated part, steps follow each other with other events between")
        group = step.group or Pattern([step])
        met = [inner.cond for inner in group.steps]
        if group.within_seconds is not None:
            whole = match_chain(events, group, key, order, id_col, time_col, buckets)
            whole = whole.select(key, F.col(f"{group.steps[0].name}_id").alias(id_col), F.lit(True).alias(f"_whole{k}"))
            events = events.join(whole, [key, id_col], "left")
            met[0] = F.col(f"_whole{k}")
        parts.append(Part(tuple(range(len(conditions) - 1, len(conditions) - 1 + len(met))), step.at_least, step.at_most, step.greedy))
        conditions += met
    bits = sum((F.when(F.coalesce(met, F.lit(False)), 1 << k).otherwise(0) for k, met in enumerate(conditions)), F.lit(0))
    found = match_repeats(events.withColumn("_bits", bits), key, order, id_col, "_bits", parts, buckets)
    if pattern.within_seconds is not None:
        for end in ("start", "end"):
            found = found.join(events.select(key, F.col(id_col).alias(f"{end}_id"), F.unix_micros(time_col).alias(f"_{end}")), [key, f"{end}_id"])
        found = found.where(F.col("_end") - F.col("_start") < int(pattern.within_seconds * 1_000_000)).drop("_start", "_end")
    first, last = pattern.steps[0].name, pattern.steps[-1].name
    return found.select(key, F.col("start_id").alias(f"{first}_id"), F.col("end_id").alias(f"{last}_id"), "repeats", "first_id", "last_id")


def first_following(events: DataFrame, key: str, order: Sequence[str], cond: Column,
                    fields: Sequence[str], name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``: struct of ``fields`` of the first later event of the key meeting ``cond``."""
    value = F.when(F.coalesce(cond, F.lit(False)), F.struct(*[F.col(f) for f in fields]))
    return running_aggregates(events, [key], order, [Running(name, "last", value)],
                              include_current=False, reverse=True, buckets=buckets)


def followed_by_any(events: DataFrame, key: str, id_col: str, time_col: str, first: Column,
                    then: Column, within_seconds: float) -> DataFrame:
    """Every pair (a, b) of a key with a meeting ``first``, b meeting ``then``, b after a in
    (time, id) order and b's time less than ``within_seconds`` after a's.

    Only candidate pairs inside a time band are ever formed: both sides are
    bucketed by time and joined on (key, bucket), so no key's events are
    paired wholesale.
    """
    a = events.where(first).select(F.col(key).alias("_a_key"), F.col(id_col).alias("a_id"),
                                   F.col(time_col).alias("a_time"))
    b = events.where(then).select(F.col(key).alias("_b_key"), F.col(id_col).alias("b_id"),
                                  F.col(time_col).alias("b_time"))
    width = int(within_seconds * 1_000_000)
    pairs = interval_join(b, a, "_b_key", "_a_key", F.unix_micros(F.col("b_time")),
                          F.unix_micros(F.col("a_time")), 0, width - 1)
    after = (F.col("b_time") > F.col("a_time")) | \
        ((F.col("b_time") == F.col("a_time")) & (F.col("b_id") > F.col("a_id")))
    return pairs.where(after).select(F.col("_a_key").alias(key), "a_id", "b_id", "a_time", "b_time")


def times_within(events: DataFrame, key: str, order: Sequence[str], id_col: str, time_col: str,
                 cond: Column, min_times: int, max_times: int, within_seconds: float,
                 buckets: int | None = None) -> DataFrame:
    """Runs of ``min_times``..``max_times`` events meeting ``cond`` (others may lie between),
    starting at every such event, spanning less than ``within_seconds``.

    Returns key, first_id, last_id, events (the run length).
    """
    hits = events.where(F.coalesce(cond, F.lit(False)))
    ahead = neighbours(hits, [key], order, F.struct(F.col(id_col).alias("id"), F.col(time_col).alias("t")),
                       max_times - 1, "_ahead", direction="next", buckets=buckets)
    ks = F.explode(F.sequence(F.lit(min_times), F.lit(max_times))).alias("events")
    runs = ahead.select(key, id_col, time_col, "_ahead", ks)
    last = F.element_at(F.col("_ahead"), F.col("events") - 1)
    runs = runs.where(F.size("_ahead") >= F.col("events") - 1).withColumn("_last", last)
    span = F.unix_micros(F.col("_last.t")) - F.unix_micros(F.col(time_col))
    return runs.where(span < F.lit(int(within_seconds * 1_000_000))).select(
        key, F.col(id_col).alias("first_id"), F.col("_last.id").alias("last_id"),
        F.col("events").cast("int").alias("events"))


def loop_until(events: DataFrame, key: str, order: Sequence[str], id_col: str, start: Column,
               loop: Column, until: Column, buckets: int | None = None) -> DataFrame:
    """Per start event: the loop events strictly between it and the first later ``until`` event
    (or the end of input), other events skipped.

    Returns key, start_id, loop_count (how many loop events), loop_offset (the
    running loop count at the start, so the j-th loop event has running count
    ``loop_offset + j``) and until_id. Loop state is never gathered: counts
    come from one forward running count and one reverse lookup.
    """
    lc = running_aggregates(events, [key], order,
                            [Running("_loops", "count", F.when(F.coalesce(loop, F.lit(False)), F.lit(1)))],
                            buckets=buckets)
    totals = lc.groupBy(key).agg(F.count(F.when(F.coalesce(loop, F.lit(False)), 1)).alias("_total"))
    looked = first_following(lc, key, order, until, [id_col, "_loops"], "_until", buckets=buckets)
    starts = looked.where(F.coalesce(start, F.lit(False))).join(totals, key)
    upto = F.coalesce(F.col("_until._loops"), F.col("_total"))
    return starts.select(key, F.col(id_col).alias("start_id"),
                         (upto - F.col("_loops")).alias("loop_count"),
                         F.col("_loops").alias("loop_offset"),
                         F.col(f"_until.{id_col}").alias("until_id"))


def indexed_loop_events(events: DataFrame, key: str, order: Sequence[str], id_col: str, loop: Column,
                        buckets: int | None = None) -> DataFrame:
    """Loop events with their running index per key: key, loop_index, id."""
    hits = events.where(F.coalesce(loop, F.lit(False)))
    idx = running_aggregates(hits, [key], order, [Running("loop_index", "count", F.lit(1))], buckets=buckets)
    return idx.select(key, "loop_index", F.col(id_col).alias("loop_id"))
