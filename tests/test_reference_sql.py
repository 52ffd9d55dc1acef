"""Registered jobs against their reference SQL on the smallest and the odd-rows tables."""

import os

import pytest

from compare import diff_frames, duckdb_frame
from kestrel.plans import corrections, keyed, patterns, reports, rows, rules, text, windows

JOBS = [
    (windows, "tumbling_window_late_output"), (windows, "lateness_classes"), (windows, "session_window"),
    (windows, "sliding_window_min_trimmed"), (windows, "min_watermark_merged_inputs"),
    (windows, "periodic_watermark_window"), (windows, "site_hourly_window_stats"),
    (keyed, "rolling_reduce"), (keyed, "jump_alert"), (keyed, "rule_threshold_jump_alert"),
    (keyed, "muted_jump_alerts"), (keyed, "co_process_latest_setpoint"), (keyed, "interval_join_calibration"),
    (keyed, "broadcast_rule_match"), (keyed, "sensor_state_upsert"), (keyed, "count_window_sliding"),
    (keyed, "rising_alert"), (keyed, "rising_alert_as_written"),
    (rows, "parse_readings"), (rows, "union_reading_sources"), (rows, "side_outputs_split"),
    (corrections, "late_reading_corrections"), (rules, "alert_rule_backtest"), (keyed, "rule_versions_upsert"),
    (reports, "over_limit_episodes"), (reports, "minute_series"), (reports, "device_outage_report"), (reports, "alert_incidents"),
    (reports, "sensor_drift"), (reports, "sensor_registry_check"), (text, "file_top_words"),
    (text, "batch_word_count"), (text, "tokenize_lines"),
    (patterns, "pattern_start_next_followed_by"), (patterns, "pattern_one_or_more_until"),
    (patterns, "pattern_iterative_condition"), (patterns, "heating_cycles_per_run"), (patterns, "pattern_timeouts"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, module, name):
    base = os.path.join(data_root, folder)
    got = getattr(module, name)(spark, base).toPandas()
    ref = duckdb_frame(base, getattr(module, name.upper() + "_SQL"))
    problem = diff_frames(got, ref)
    assert problem is None, problem
