"""Comparing a Spark result with a DuckDB reference query over the same stored tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("reading_lines", "sensor_topic", "word_lines", "sensors", "control_events",
          "device_events", "alert_rules")


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def diff_frames(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when both hold the same rows (as a bag); else a short description of the difference."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in ref_pdf.columns]
    if missing:
        return f"reference lacks columns {missing}"
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(ref_pdf, cols), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        if not _same(x, y, tol):
            return f"first differing row: spark {x} vs reference {y}"
    return None


def _same(x, y, tol):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(p, q, tol) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, int) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return x == y
