"""Event-time timer alerts: a rise arms a timer, expiry alerts, a fall may cancel it.

Per key, readings are handled in (time, seq) order with ``last`` starting at
``initial`` and no timer. For each reading: a timer due at or before its time
fires first (alert at the due time); then a rise (value above ``last``) with no
timer arms one due ``delay`` later; with ``cancel_on_fall`` a fall disarms it;
``last`` becomes the value. When the input ends, timers due at or before the
highest time of all readings fire.

Replaying that per key would put a hot key's whole history into one task.
Instead the rows are sorted once into ranges of (key, time, seq) of equal size,
and each range is replayed on its own. Only its first key can have begun in an
earlier range, with a timer that isn't known there. After the first row such a
timer is due within ``delay``, so a first pass follows all cases at once; they
soon come to the same. One small row for each range tells what comes out of it
in each case, which gives the state in which every range starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import default_bucket_count
from kestrel.session import checkpoint_root, ship_package

#: Due time that stands for no timer; above every possible time.
NONE = 1 << 70

#: Ranges to an order bucket: a task sorts one range, which should fit in its memory.
RANGE_PARTS = 8


@dataclass(frozen=True)
class Rule:
    """What arms and disarms timers."""

    delay: int
    cancel_on_fall: bool
    initial: float

    def replay(self, times: list[int], values: list[float], last: float, due: int, alerts: list[int]) -> tuple[float, int]:
        """(last value, due time) after these readings; timers that fire go to ``alerts``."""
        delay, cancel = self.delay, self.cancel_on_fall
        for time, value in zip(times, values):
            if due <= time:
                alerts.append(due)
                due = NONE
            if value > last:
                if due == NONE:
                    due = time + delay
            elif cancel and value < last:
                due = NONE
            last = value
        return last, due


class Cases:
    """Follows a key from its first row in a range, for every timer that may be set after that row.

    ``timers`` has the distinct due times now, each with the cases that lead to it; a case is the range
    (after, up to] of due times at the start, or None for no timer. Due times from the start that are
    still ahead are one case, ``ahead``.
    """

    def __init__(self, rule: Rule, time: int, value: float):
        self.rule, self.last = rule, value
        self.timers: dict[int, list] = {NONE: [None]}
        self.ahead: tuple[int, int] | None = (time - 1, time + rule.delay)

    def follow(self, times: list[int], values: list[float]) -> None:
        at = 0
        while at < len(times) and (self.ahead or len(self.timers) > 1):
            self._step(times[at], values[at])
            at += 1
        if at < len(times):
            (due, cases), = self.timers.items()
            self.last, due = self.rule.replay(times[at:], values[at:], self.last, due, [])
            self.timers = {due: cases}

    def _step(self, time: int, value: float) -> None:
        timers, rise, fall = self.timers, value > self.last, self.rule.cancel_on_fall and value < self.last
        self.last = value
        free = [case for due in [due for due in timers if due <= time or due == NONE] for case in timers.pop(due)]
        if self.ahead and (fall or self.ahead[0] < time):
            low, high = self.ahead
            passed = high if fall else min(time, high)
            free.append((low, passed))
            self.ahead = (passed, high) if passed < high else None
        if fall:
            free += [case for due in list(timers) for case in timers.pop(due)]
        if free:
            timers.setdefault(time + self.rule.delay if rise else NONE, []).extend(free)

    def summary(self) -> dict:
        """What comes out: without a timer at the start, and by its due time up to those that are still ahead."""
        ends = [(case, due) for due, cases in self.timers.items() for case in cases]
        free = next(due for case, due in ends if case is None)
        ranges = sorted((case[1], due) for case, due in ends if case is not None)
        return {"last": self.last, "due": _stored(free), "upto": [upto for upto, _ in ranges], "then": [_stored(due) for _, due in ranges]}


def _stored(due: int) -> int | None:
    return None if due == NONE else due


def _due(stored: int | None) -> int:
    return NONE if stored is None else stored


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(key, it begins here, state it begins with or None, times, values, more keys follow in the batch) for each run of a key."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key")
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]
        times, values = batch.column("time").fill_null(0).to_numpy().tolist(), batch.column("value").to_numpy().tolist()
        states = set(np.flatnonzero(batch.column("time").is_null().to_numpy(zero_copy_only=False)).tolist())
        for start, stop in zip(cuts, cuts[1:]):
            key, opening = keys[start].as_py(), None
            begins = start > 0 or before is None or before != (key,)
            if start in states:
                opening = (values[start], _due(batch.column("due")[start].as_py()))
            first = start + (opening is not None)
            yield key, begins, opening, times[first:stop], values[first:stop], stop < len(codes)
        before = (key,)


_SUMMARY = ("range int, first_key {kind}, last_key {kind}, time long, value double, last double, due long, "
            "upto array<long>, then array<long>, newest long")


def _summaries(batches, rule, schema):
    """One row for each range: the state of its last key, in every case (``upto``, ``then``) if it has no other."""
    row, cases, state, newest = {}, None, None, None

    def numbered():
        for batch in batches:
            if batch.num_rows:
                row.setdefault("range", batch.column("range")[0].as_py())
            yield batch

    for key, begins, opening, times, values, ended in _pieces(numbered()):
        newest = max([newest, times[-1]] if times and newest is not None else times[-1:], default=newest)
        if "first_key" not in row:
            row["first_key"] = key
            if opening is None:
                row.update(time=times[0], value=values[0])
                cases = Cases(rule, times[0], values[0])
                times, values = times[1:], values[1:]
        elif begins:
            state, cases = (rule.initial, NONE), None
        row["last_key"] = key
        if cases:
            cases.follow(times, values)
        elif not ended:  # only the last key of a range goes on in the next
            state = rule.replay(times, values, *(opening or state), [])
        elif opening:
            state = opening
    if row:
        row.update(cases.summary() if cases else {"last": state[0], "due": _stored(state[1])})
        row["newest"] = newest
        yield pa.RecordBatch.from_pylist([{name: row.get(name) for name in schema.names}], schema=schema)


def _starts(summaries: list, rule: Rule) -> dict[int, tuple[float, int, bool]]:
    """By range: last value and due time of its first key when it starts, and whether its last key goes on in the next."""
    starts, state, before = {}, (rule.initial, NONE), None
    for row in sorted(summaries, key=lambda row: row["range"]):
        goes_on = before is not None and before["last_key"] == row["first_key"] and row["time"] is not None
        state = state if goes_on else (rule.initial, NONE)
        if goes_on:
            starts[before["range"]] = (*starts[before["range"]][:2], True)
        starts[row["range"]] = (*state, False)
        then = _due(row["due"])
        if row["upto"] is not None:
            due = rule.replay([row["time"]], [row["value"]], *state, [])[1]
            if due != NONE:
                then = next((_due(then) for upto, then in zip(row["upto"], row["then"]) if due <= upto), due)
        state, before = (row["last"], then), row
    return starts


def _alerts(batches, rule, starts, end_time, schema):
    """Alerts of every key in a range, and its state after the last reading where the schema has it."""
    state, current, goes_on, found, place = None, None, False, [], {}

    def numbered():
        for batch in batches:
            if batch.num_rows:
                place.setdefault("range", batch.column("range")[0].as_py())
            yield batch

    def finish():
        last, due = state
        if due <= end_time:
            found.append((current[0], due, None, None))
            due = NONE
        if "last" in schema.names:
            found.append((current[0], None, last, _stored(due)))

    def rows():
        columns = list(zip(*found))[:len(schema)]
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, schema.types)], schema=schema)

    for key, begins, opening, times, values, _ in _pieces(numbered()):
        if current is None:
            *state, goes_on = starts[place["range"]]
        elif begins:
            finish()
            state = (rule.initial, NONE)
        current, due = (key,), []
        state = rule.replay(times, values, *(opening or state), due)
        found += [(key, time, None, None) for time in due]
        if len(found) > 50_000:
            yield rows()
    if current is not None and not goes_on:
        finish()
    if found:
        yield rows()


def rise_timer_alerts(readings: DataFrame, delay: int = 10, cancel_on_fall: bool = True,
                      key: str = "id", time_col: str = "timestamp", value_col: str = "temperature",
                      seq_col: str = "seq", initial: float = 0.0,
                      end_time: int | None = None, states: DataFrame | None = None) -> DataFrame:
    """Alerts (key, alert_time) of the rising-value timer described in the module docstring.

    ``end_time`` is the highest time of the whole input, when ``readings``
    holds only some keys of it; by default it is the highest time in ``readings``.

    With ``states`` (key, last, due) the keys go on from there. The result then also has a row without
    ``alert_time`` for each key, with its state after the readings: ``last`` and, for a timer not yet due, ``due``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    spark = readings.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rule, kind = Rule(delay, cancel_on_fall, float(initial)), readings.schema[key].dataType.simpleString()
    rows = readings.select(F.col(key).alias("key"), F.col(time_col).cast("long").alias("time"), F.col(seq_col).alias("seq"),
                           F.col(value_col).cast("double").alias("value"))
    kept = ["key", "time", "value"]
    if states is not None:
        first = states.select(F.col(key).alias("key"), F.lit(None).cast("long").alias("time"), F.lit(None).alias("seq"), F.col("last").alias("value"), "due")
        rows, kept = rows.withColumn("due", F.lit(None).cast("long")).unionByName(first), [*kept, "due"]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), default_bucket_count(readings, RANGE_PARTS))
    order = ["key", "time", "seq"]  # a state has no time and comes first
    # The checkpoint keeps ranges and their order as they are.
    ranges = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(*kept, F.spark_partition_id().alias("range")).checkpoint()

    schema = StructType.fromDDL(_SUMMARY.format(kind=kind))
    found = ranges.mapInArrow(partial(_summaries, rule=rule, schema=to_arrow_schema(schema)), schema).collect()
    end = max([row["newest"] for row in found if row["newest"] is not None], default=-NONE) if end_time is None else end_time
    result = StructType.fromDDL("key " + kind + ", alert_time long" + (", last double, due long" if states is not None else ""))
    alerts = ranges.mapInArrow(partial(_alerts, rule=rule, starts=_starts(found, rule), end_time=end, schema=to_arrow_schema(result)), result)
    return alerts.withColumnRenamed("key", key)
