"""Plan checks: built-in jobs stay in the JVM and never put a key or the whole input in one task."""

import os
import re

import pytest

from kestrel.plans import keyed, text, windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [keyed.rolling_reduce, keyed.jump_alert, keyed.count_window_tumbling,
                                 text.batch_word_count, windows.window_mean])
def test_keyed_jobs_have_no_python_and_no_single_partition(spark, sf, buckets, job):
    plan = physical_plan(job(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_exact_watermark_gathers_only_bucket_summaries(spark, sf, buckets):
    plan = physical_plan(windows.tumbling_window_late_output(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan
    # The one unpartitioned window runs over one summary row per order bucket.
    singles = [m.start() for m in re.finditer("SinglePartition", plan)]
    assert len(singles) <= 1
    if singles:
        assert "_order_bucket" in plan[singles[0]:]


def test_scan_reads_only_needed_columns(spark, sf):
    plan = physical_plan(keyed.kind_count_state(spark, sf))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<event_id:bigint,device_id:bigint,event_ts:timestamp,name:string>" in scan
