"""Patterns with a repeated part, matched by an automaton that runs over all events at once.

A pattern becomes a table: in each state, an event leads to another state. What a stretch of events does
is then a small map from the state before it to the state after it, and two stretches in a row combine
into one. Neighbouring events are combined, then pairs, fours and so on, until every event knows what all
later events of its bucket do from each state. Buckets of a key are combined the same way, so no task
needs all events of a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import ORDER_BUCKET, default_bucket_count, with_order_buckets
from kestrel.session import checkpoint_root, ship_package

#: In place of an event: none, and the one that began the repetition under way before this stretch.
NONE, CARRIED = -1, -2
ACCEPT = 0


@dataclass(frozen=True)
class Part:
    """Conditions to meet one after the other, as bits, and how often; other events may lie between."""

    bits: tuple[int, ...]
    at_least: int = 1
    at_most: int | None = 1
    greedy: bool = True

    @property
    def repeats(self) -> bool:
        return (self.at_least, self.at_most) != (1, 1)


@dataclass
class Automaton:
    """By state and event bits: the next state, and whether a repetition begins or completes. State 1 comes first."""

    state: np.ndarray
    begins: np.ndarray
    completes: np.ndarray


def compiled(parts: Sequence[Part]) -> Automaton:
    """The automaton of the parts that follow a start event; the last part is a single condition."""
    width = 1 << max(bit + 1 for part in parts for bit in part.bits)
    numbers, todo, rows = {(0, 0, 0): 1}, [(0, 0, 0)], []
    while todo:
        place = todo.pop(0)
        row = []
        for mask in range(width):
            after, begins, completes = _move(parts, place, mask)
            if after is not None and after not in numbers:
                numbers[after] = len(numbers) + 1
                todo.append(after)
            row.append((ACCEPT if after is None else numbers[after], begins, completes))
        rows.append(row)
    table = np.array([[(ACCEPT, 0, 0)] * width, *rows])
    return Automaton(table[:, :, 0], table[:, :, 1] > 0, table[:, :, 2] > 0)


def _move(parts, place, mask):
    """(place after an event or None at the end, a repetition begins, one completes) from (part, step, times done)."""
    k, step, done = place
    part = parts[k]

    def met(bit):
        return mask >> bit & 1

    def taken(k, step, done):
        last = step + 1 == len(parts[k].bits)
        flags = (parts[k].repeats and step == 0, parts[k].repeats and last)
        if not last:
            return (k, step + 1, done), *flags
        enough = parts[k].at_least if parts[k].at_most is None else parts[k].at_most
        done = min(done + 1, enough)
        if parts[k].repeats and parts[k].at_most != done or parts[k].repeats and parts[k].at_most is None:
            return (k, 0, done), *flags
        return (None if k + 1 == len(parts) else (k + 1, 0, 0)), *flags

    def leaving():
        later, free = k, done >= part.at_least
        while free and later + 1 < len(parts):
            later += 1
            if met(parts[later].bits[0]):
                return taken(later, 0, 0)
            free = parts[later].at_least == 0
        return None

    own = taken(k, step, done) if met(part.bits[step]) else None
    found = own or leaving() if step or part.greedy else leaving() or own
    return found or (place, False, False)


def _then(a: dict[str, np.ndarray], b: dict[str, np.ndarray], follows: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
    """What the stretches `a` do together with those of `b` at `follows`, at the given rows."""
    at = (follows[:, None], a["state"][rows])
    one, two = ({name: values[place] for name, values in stretch.items()} for stretch, place in ((a, rows), (b, at)))
    return {"state": two["state"], "count": one["count"] + two["count"],
            "begin": np.where(two["begin"] == CARRIED, one["begin"], two["begin"]),
            "first": np.where(one["first"] != NONE, one["first"], np.where(two["first"] == CARRIED, one["begin"], two["first"])),
            "last": np.where(two["last"] != NONE, two["last"], one["last"]),
            "end": np.where(one["end"] != NONE, one["end"], two["end"])}


def _suffixes(effect: dict[str, np.ndarray], stop: np.ndarray) -> dict[str, np.ndarray]:
    """From what single rows do to what each row does with all later ones before its `stop`."""
    width, at = 1, np.arange(len(stop))
    while True:
        rows = np.flatnonzero(at + width < stop)
        if not len(rows):
            return effect
        joined = _then(effect, effect, rows + width, rows)
        effect = {name: values.copy() for name, values in effect.items()}
        for name, values in joined.items():
            effect[name][rows] = values
        width *= 2


def _stops(*columns: pa.ChunkedArray) -> np.ndarray:
    """For each row the end of the run of rows that are equal in all columns."""
    size = len(columns[0])
    new = np.zeros(size, bool)
    for values in columns:
        codes = values.combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        new[1:] |= codes[1:] != codes[:-1]
    cuts = np.append(np.flatnonzero(new), size)
    return cuts[np.searchsorted(cuts, np.arange(size), "right")]


_EFFECT = ("state", "count", "begin", "first", "last", "end")
_EFFECT_DDL = ", ".join(f"{name} array<long>" for name in _EFFECT)


def _columns(effect: dict[str, np.ndarray], rows: np.ndarray) -> list[pa.Array]:
    width = effect["state"].shape[1]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(effect[name][rows].astype(np.int64).ravel())) for name in _EFFECT]


def _within_buckets(batches, automaton):
    """For every start event what the later events of its bucket do, and for every bucket what all of it does."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    mask, ids = table.column("bits").to_numpy(), table.column("id").to_numpy()
    stop = _stops(table.column("key"), table.column(ORDER_BUCKET))
    event = np.broadcast_to(ids[:, None], (len(ids), len(automaton.state)))
    state, begins, completes = (values[:, mask >> 1].T for values in (automaton.state, automaton.begins, automaton.completes))
    ending = (state == ACCEPT) & (np.arange(state.shape[1]) != ACCEPT)
    single = {"state": state, "count": completes.astype(np.int64), "begin": np.where(begins, event, CARRIED),
              "first": np.where(completes, np.where(begins, event, CARRIED), NONE), "last": np.where(completes, event, NONE),
              "end": np.where(ending, event, NONE)}
    effect = _suffixes(single, stop)
    idle = {name: np.full((1, state.shape[1]), fill, np.int64) for name, fill in zip(_EFFECT, (0, 0, CARRIED, NONE, NONE, NONE))}
    idle["state"][0] = np.arange(state.shape[1])
    effect = {name: np.concatenate([effect[name], idle[name]]) for name in _EFFECT}
    at = np.arange(len(ids))
    starts = np.flatnonzero(mask & 1)
    later = np.where(starts + 1 < stop[starts], starts + 1, len(ids))  # the idle row where the bucket ends with the start
    firsts = np.flatnonzero(np.append(True, stop[1:] != stop[:-1]))
    for rows, source, start in ((later, starts, ids[starts]), (firsts, at[firsts], None)):
        columns = [table.column(name).take(pa.array(source)).combine_chunks() for name in ("key", ORDER_BUCKET)]
        start = pa.nulls(len(rows), pa.int64()) if start is None else pa.array(start)
        yield from pa.table([*columns, start, *_columns(effect, rows)], ["key", ORDER_BUCKET, "start", *_EFFECT]).to_batches(max_chunksize=50_000)


def _across_buckets(table):
    """For every bucket of a key what all later buckets do."""
    table = table.sort_by(ORDER_BUCKET)
    effect = {name: np.array(table.column(name).to_pylist(), np.int64) for name in _EFFECT}
    effect = _suffixes(effect, np.full(table.num_rows, table.num_rows))
    rows = np.arange(1, table.num_rows)
    return pa.table([*(table.column(name).slice(0, len(rows)) for name in ("key", ORDER_BUCKET)), *_columns(effect, rows)],
                    ["key", ORDER_BUCKET, *_EFFECT])


def match_repeats(events: DataFrame, key: str, order: Sequence[str], id_col: str, bits: str, parts: Sequence[Part],
                  buckets: int | None = None) -> DataFrame:
    """(key, start_id, end_id, repeats, first_id, last_id): one match for each start event that has one.

    In the integer column `bits`, the lowest bit marks start events, and bit k + 1 those that meet condition k of
    the parts. `repeats` counts the completed repetitions of the repeated part; `first_id` is the event that began
    the first of them and `last_id` the one that completed the last, null without any. Ids are integers from 0 up.
    """
    if sum(part.repeats for part in parts) > 1 or parts[-1].repeats or len(parts[-1].bits) > 1:
        raise ValueError("a pattern has one repeated part at most, and ends with a single step")
    ship_package(events.sparkSession)
    checkpoint_root(events.sparkSession)
    kind = events.schema[key].dataType.simpleString()
    used = events.where(F.col(bits) != 0).select(F.col(key).alias("key"), F.col(id_col).cast("long").alias("id"), F.col(bits).alias("bits"),
                                                 *[F.col(name).alias(f"order{k}") for k, name in enumerate(order)]).checkpoint()
    count = buckets or default_bucket_count(events)
    places = [f"order{k}" for k in range(len(order))]
    tasks = max(count, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = with_order_buckets(used, "order0", count).repartition(tasks, "key", ORDER_BUCKET).sortWithinPartitions("key", ORDER_BUCKET, *places)
    fields = f"key {kind}, {ORDER_BUCKET} int"
    stretches = dealt.mapInArrow(partial(_within_buckets, automaton=compiled(parts)), f"{fields}, start long, {_EFFECT_DDL}").checkpoint()
    later = stretches.where("start is null").drop("start").groupBy("key").applyInArrow(_across_buckets, f"{fields}, {_EFFECT_DDL}")

    starts = stretches.where("start is not null").select("key", ORDER_BUCKET, "start", *[F.get(name, F.lit(1)).alias(name) for name in _EFFECT])
    ahead = later.select("key", ORDER_BUCKET, F.struct(*_EFFECT).alias("ahead"))
    both = starts.join(ahead, ["key", ORDER_BUCKET], "left")
    own = {name: F.col(name) for name in _EFFECT}
    then = {name: F.get(f"ahead.{name}", F.col("state").cast("int")) for name in _EFFECT}
    first = (F.when(own["first"] != NONE, own["first"]).when(then["first"] == CARRIED, own["begin"]).otherwise(then["first"]))
    last = F.when(then["last"] != NONE, then["last"]).otherwise(own["last"])
    end = F.when(own["end"] != NONE, own["end"]).otherwise(then["end"])
    found = both.select(F.col("key").alias(key), F.col("start").alias("start_id"), end.alias("end_id"),
                        (own["count"] + F.coalesce(then["count"], F.lit(0))).cast("int").alias("repeats"),
                        F.coalesce(first, F.lit(NONE)).alias("first_id"), last.alias("last_id"))
    return found.where(F.col("end_id") >= 0).withColumns({name: F.nullif(name, F.lit(NONE).cast("long")) for name in ("first_id", "last_id")})
