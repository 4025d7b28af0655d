"""Small hand-checked inputs: windows, row frames, changelogs, patterns, change events."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tidewater.functions.time import epoch_ms_to_second_time
from tidewater.functions.util import floor_div
from tidewater.operators.frames import previous_row_frame
from tidewater.operators.patterns import adjacent_pairs, failure_alerts

SCHEMA = "seq bigint, id string, ts bigint, vc int"


def sensors(spark, triples):
    """Rows written (n, seconds, vc) become sensor_0n, n seconds in ms, vc; seq is the position."""
    return spark.createDataFrame(
        [(i, f"sensor_0{n}", s * 1000, v) for i, (n, s, v) in enumerate(triples)], SCHEMA
    ).withColumn("t", epoch_ms_to_second_time("ts"))


READINGS = [(4, 65, 7), (4, 61, 3), (5, 118, 20), (4, 121, 9), (6, 59, 1), (4, 95, 6), (5, 240, 2), (4, 62, 5)]


def windows(df):
    return sorted(
        (r["id"][-1:], int(r["wStart"].replace(tzinfo=datetime.timezone.utc).timestamp()), r["vc_sum"]) for r in df.collect()
    )


def as_expected(triples):
    return sorted((str(n), s, v) for n, s, v in triples)


def test_row_frame(spark):
    df = sensors(spark, READINGS).withColumn("t_s", floor_div("ts", 1000))
    out = previous_row_frame(df, "id", ["t_s", "seq"], "t_s", "vc", block_seconds=60).collect()
    by_sensor = {}
    for r in sorted(out, key=lambda r: (r["id"], r["ts"], r["seq"])):
        by_sensor.setdefault(r["id"][-1], []).append((r["vc"], r["cnt"], r["vc_sum"]))
    assert by_sensor["4"] == [(3, 1, 3), (5, 2, 8), (7, 2, 12), (6, 2, 13), (9, 2, 15)]
    assert by_sensor["5"] == [(20, 1, 20), (2, 2, 22)]
    assert by_sensor["6"] == [(1, 1, 1)]


LOGIN_SCHEMA = "seq bigint, userId string, ip string, flag string, eventTime string, t bigint"


def login_case(spark, events):
    return spark.createDataFrame(
        [(i, "1", "0.0.0.0", flag, str(t), t) for i, (flag, t) in enumerate(events)], LOGIN_SCHEMA
    )


# made-up login sequences for one user at one address
CASES = [
    ([("success", 20), ("fail", 21), ("fail", 24), ("success", 25), ("fail", 27)], [21], []),
    ([("fail", 1), ("fail", 2), ("fail", 3)], [1, 2], [6]),
    ([("fail", 1), ("fail", 2), ("fail", 3), ("success", 4)], [1, 2], []),
    ([("fail", 1), ("fail", 2), ("fail", 3), ("success", 6)], [1, 2], [6]),
    ([("fail", 1), ("fail", 6)], [], []),
]


def test_login_pairs_and_alerts(spark):
    for events, pair_times, alert_times in CASES:
        df = login_case(spark, events)
        fail = F.col("flag") == "fail"
        pairs = adjacent_pairs(df, "userId", "t", "seq", fail, fail, 5, ["seq", "eventTime"], block_seconds=4)
        assert sorted(int(r["eventTime"]) for r in pairs.collect()) == pair_times, events
        alerts = failure_alerts(df, "userId", "t", fail, F.col("flag") == "success", 3, 5, block_seconds=5)
        got = sorted(int(r["alert_time"].replace(tzinfo=datetime.timezone.utc).timestamp()) for r in alerts.collect())
        assert got == alert_times, events
