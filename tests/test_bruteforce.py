"""Jobs without reference SQL against plain-Python versions over the odd-rows and smallest tables."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from kestrel.plans import patterns, rows, text


def table(data_root, folder, name):
    return pq.read_table(os.path.join(data_root, folder, f"{name}.parquet")).to_pandas()


def jvm_split(s, sep):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_scalar_string_functions(spark, data_root):
    want = {}
    for seq, line in table(data_root, "odd", "reading_lines")[["seq", "line"]].itertuples(index=False):
        p = jvm_split(line, ",")
        first = p[0] if p else line
        want[seq] = (len(p), first, re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", line), first + "_suffix",
                     first.upper(), line == "", line.startswith("sensor"), first.lower() == "sensor1")
    got = {r[0]: tuple(r[1:]) for r in rows.scalar_string_functions(spark, os.path.join(data_root, "odd")).collect()}
    assert got == want


def test_mixed_element_values(spark, data_root):
    def kind(p):
        if p is None:
            return ("invalid", None)
        try:
            d = json.loads(p)
        except ValueError:
            return ("invalid", None)
        if not isinstance(d, dict):
            return ("invalid", None)
        if "v" not in d:
            return ("missing", None)
        v = d["v"]
        for t, name in ((type(None), "null"), (bool, "boolean"), (str, "string"), (list, "array"),
                        (dict, "object"), (int, "integer")):
            if isinstance(v, t):
                return (name, v if name == "string" else None)
        return ("decimal", None)

    ce = table(data_root, "odd", "control_events").drop_duplicates("cmd_id")
    want = {c: kind(p) for c, p in zip(ce.cmd_id, ce.payload)}
    got = {r[0]: (r[1], r[2]) for r in rows.mixed_element_values(spark, os.path.join(data_root, "odd")).collect()}
    assert got == want


def test_distinct_upper_characters(spark, data_root):
    want = set()
    for line in table(data_root, "odd", "word_lines").line:
        for token in jvm_split(line, " "):
            want.update(token.upper())
    got = {r[0] for r in text.distinct_upper_characters(spark, os.path.join(data_root, "odd")).collect()}
    assert got == want


def device_sequences(data_root, folder):
    ev = table(data_root, folder, "device_events").sort_values(["device_id", "event_ts", "event_id"])
    return {d: list(g[["event_id", "name"]].itertuples(index=False)) for d, g in ev.groupby("device_id")}


def first_after(seq, start, name):
    return next((i for i in range(start + 1, len(seq)) if seq[i][1] == name), None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pattern_group(spark, data_root, folder):
    want = set()
    for d, seq in device_sequences(data_root, folder).items():
        for i, (eid, name) in enumerate(seq):
            if name != "start":
                continue
            h = first_after(seq, i, "heat")
            c = first_after(seq, h, "cool") if h is not None else None
            e = first_after(seq, c, "end") if c is not None else None
            if e is not None:
                want.add((d, eid, seq[h][0], seq[c][0], seq[e][0]))
    got = {tuple(r) for r in patterns.pattern_group(spark, os.path.join(data_root, folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pattern_optional_greedy(spark, data_root, folder):
    want = set()
    for d, seq in device_sequences(data_root, folder).items():
        for i, (eid, name) in enumerate(seq):
            if name != "start":
                continue
            e = first_after(seq, i, "end")
            if e is None:
                continue
            heats = sum(1 for j in range(i + 1, e) if seq[j][1] == "heat")
            want.add((d, eid, heats if heats >= 2 else 0, seq[e][0]))
    got = {tuple(r) for r in patterns.pattern_optional_greedy(spark, os.path.join(data_root, folder)).collect()}
    assert got == want
