"""Session settings, extreme values and malformed messages change no result silently."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.functions.time import processing_time, time_bucket_label
from tidewater.operators.lateness import arrival_watermark
from tidewater.operators.patterns import adjacent_pairs, failure_alerts, login_events
from tidewater.plans import cdc, csv, sensors
from tidewater.session import shared_dir
from tidewater.sources.topics import TOPIC_SCHEMA, decode_sensor_json


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_results_do_not_depend_on_the_session_zone(spark, data_root, zone):
    clocks = spark.createDataFrame([(1793511000,), (1793514600,)], "s bigint")  # 05:30 and 06:30 UTC, where New York sets clocks back
    labels = clocks.select(time_bucket_label(F.timestamp_seconds("s"), pattern="yyyy-MM-dd_HH_mm")).collect()
    assert [r[0] for r in labels] == ["2026-11-01_13_30", "2026-11-01_14_30"]
    folder = f"{data_root}/sf0.001"
    late = cdc.change_events(spark, folder).where("unix_micros(timestamp) >= 1773014400000000").count()
    assert cdc.cdc_start_position(spark, folder).count() == late > 0
    days = sensors.sensor_lateness_profile(spark, folder).groupBy("day").agg(F.sum("n").alias("n")).collect()
    want = sensors.readings(spark, folder).where("ts is not null").groupBy(F.expr("ts div 86400000").alias("d")).count().collect()
    assert {(r["day"] - datetime.date(1970, 1, 1)).days: r["n"] for r in days} == {r["d"]: r["count"] for r in want}


def test_extreme_login_times_still_pair(spark):
    top = (1 << 63) - 1
    rows = [(1, "u", "i", "fail", str(top - 2)), (2, "u", "i", "fail", str(top)), (3, "u", "i", "fail", str(-top)), (4, "u", "i", "fail", "x")]
    events = login_events(spark.createDataFrame(rows, "seq bigint, userId string, ip string, flag string, eventTime string"))
    fail = F.col("flag") == "fail"
    assert [r["seq"] for r in adjacent_pairs(events, "userId", "t", "seq", fail, fail, 5, ["seq"]).collect()] == [1]
    assert failure_alerts(events, "userId", "t", fail, F.lit(False), 1).count() == 0  # no timestamp can show them


def test_only_whole_json_objects_are_valid(spark):
    good = b'{"id":"a","ts":1,"vc":2}'
    # deliberately malformed values, with what is wrong
    bad = [good + b"xyz", good + good, good + b"," + good, b'{"id":"\xff","ts":1,"vc":2}', b"", b"[1]", b'{"id":"a","id":"b","ts":1}']
    values = [good, b" " + good + b"\n", *bad]
    frame = spark.createDataFrame([(None, v, "sensor", 0, i, None, 0) for i, v in enumerate(values)], TOPIC_SCHEMA)
    valid, rejected = decode_sensor_json(frame)
    assert sorted(r["offset"] for r in valid.collect()) == [0, 1]
    assert {r["reason"] for r in rejected.collect()} == {"bad_json"} and rejected.count() == len(bad)


def test_watermark_with_wide_steps_between_arrival_numbers(spark):
    rows = spark.range(5000).select((F.col("id") * 1_000_003).alias("seq"), (F.col("id") * 10).alias("ts"))
    marked = arrival_watermark(rows, "seq", "ts", 0, block_rows=500).where(F.col("watermark_ms") == F.col("ts") - 10)
    assert marked.count() == 4999


def test_processing_time_is_one_instant_within_the_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs = [sensors.processing_time_column, sensors.values_processing_time_print, csv.csv_processing_time_table]
    for job in jobs:
        start = datetime.datetime.now(datetime.timezone.utc)
        df = job(spark, folder)
        clocks = [n for n, kind in df.dtypes if kind.startswith("timestamp")]
        seen = {int(r[0]) for c in clocks for r in df.select(F.unix_micros(c)).distinct().collect()}
        end = datetime.datetime.now(datetime.timezone.utc)
        assert len(clocks) == 1 and len(seen) == 1
        assert start.timestamp() - 1 <= seen.pop() / 1e6 <= end.timestamp() + 1
    assert spark.range(1).select(processing_time()).first()[0] is not None


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: default)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())
