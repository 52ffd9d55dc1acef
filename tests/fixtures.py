"""Small inputs built by the tests.

SENSOR_ROWS is a small sensor file (17 readings of two sensors, blank lines
removed, ``seq`` = line number) with disorder and repeated event times;
WORD_LINES a four-line word file. Other rows are made up in the tests.
"""

SENSOR_ROWS = [
    (1, "sensor1", 1593936101, 1), (2, "sensor1", 1593936102, 2), (3, "sensor1", 1593936103, 3),
    (4, "sensor1", 1593936119, 4), (5, "sensor1", 1593936103, 5), (6, "sensor1", 1593936108, 6),
    (7, "sensor1", 1593936103, 7), (8, "sensor1", 1593936103, 9), (9, "sensor1", 1593936103, 10),
    (10, "sensor1", 1593936103, 14), (14, "sensor1", 1593936130, 6), (15, "sensor1", 1593936131, 6),
    (16, "sensor1", 1594483018, 6), (18, "sensor1", 1594485261, 6), (19, "sensor1", 1594485262, 6),
    (20, "sensor9", 1594485263, 9), (21, "sensor9", 1594486222, 3),
]

SENSOR_LINES = [(seq, f"{sid},{ts},{temp}") for seq, sid, ts, temp in SENSOR_ROWS]

WORD_LINES = [
    (1, "hello world"),
    (2, "my name is JOHN"),
    (3, "how are you doing today"),
    (4, "what is the weather today"),
]


def lines_df(spark, rows, with_arrival=False):
    if with_arrival:
        return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string")
    return spark.createDataFrame(rows, "seq long, line string")


def readings_df(spark, rows):
    """Typed readings (seq, id, timestamp, temperature) from (seq, id, timestamp, temperature) tuples."""
    return spark.createDataFrame([(s, i, t, float(v)) for s, i, t, v in rows],
                                 "seq long, id string, timestamp long, temperature double")
