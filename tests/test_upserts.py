import datetime as dt

from kestrel.operators.state import command_state_partials, command_state_view, merge_command_states, upsert_latest

T0 = dt.datetime(2020, 7, 5, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_rule_upsert_keeps_newest_version_in_any_order(spark):
    # Made-up rule versions.
    schema = "rule_id long, version int, threshold double"
    v1 = spark.createDataFrame([(1, 1, 10.0), (2, 1, 5.0)], schema)
    v2 = spark.createDataFrame([(1, 2, 12.0)], schema)
    forward = upsert_latest(upsert_latest(None, v1, "rule_id", "version"), v2, "rule_id", "version")
    backward = upsert_latest(upsert_latest(None, v2, "rule_id", "version"), v1, "rule_id", "version")
    again = upsert_latest(forward, v2, "rule_id", "version")
    assert rows_of(forward) == rows_of(backward) == rows_of(again) == [(1, 2, 12.0), (2, 1, 5.0)]


def test_command_state_merge_is_idempotent_and_order_free(spark):
    # Made-up commands; cmd 3 is a retried copy and 'MUTE' is not a counted kind.
    schema = "cmd_id long, sensor_id string, issued_at timestamp, kind string, value double"
    at = [T0 + dt.timedelta(seconds=s) for s in range(6)]
    first = spark.createDataFrame([(1, "a", at[0], "setpoint", 20.0), (2, "a", at[1], "mute", None),
                                   (3, "a", at[2], "calibrate", 0.5), (3, "a", at[2], "calibrate", 0.5)], schema)
    second = spark.createDataFrame([(4, "a", at[3], "unmute", None), (5, "a", at[4], "MUTE", None),
                                    (6, "a", at[5], "setpoint", None)], schema)
    p1, p2 = command_state_partials(first), command_state_partials(second)
    one_way = merge_command_states(merge_command_states(None, p1), p2)
    other_way = merge_command_states(merge_command_states(None, p2), p1)
    replayed = merge_command_states(one_way, p2)
    want = [("a", 20.0, 0.5, False, at[5].replace(tzinfo=None))]
    assert rows_of(command_state_view(one_way)) == want
    assert rows_of(command_state_view(other_way)) == want == rows_of(command_state_view(replayed))
