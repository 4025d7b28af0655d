"""Streams equal their batch answers across micro-batches and restarts."""

from __future__ import annotations

import datetime
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import rows
from tidewater.functions.time import epoch_ms_to_second_time
from tidewater.functions.util import floor_div
from tidewater.operators.changelog import retract_changelog
from tidewater.operators.frames import previous_row_frame
from tidewater.operators.patterns import adjacent_pairs, failure_alerts, login_events
from tidewater.plans import streams
from tidewater.sources.topics import TOPIC_SCHEMA
from tidewater.streaming import stateful
from tidewater.streaming.sinks import read_file_sink

END = "zz_end"
END_MS = 4102444800000


def made_up_readings(spark, n=1500, seed=3):
    """Made-up readings in arrival order with disorder, repeats, null ids/levels and a hot sensor."""
    rng = random.Random(seed)
    out, clock = [], 1_772_409_600_000
    for seq in range(n):
        clock += rng.randrange(0, 4000)
        late = rng.choice([0, 0, 0, 0, rng.randrange(0, 90_000), rng.randrange(0, 7_200_000)])
        sid = "s_hot" if rng.random() < 0.35 else (None if rng.random() < 0.03 else f"s_{rng.randrange(12)}")
        vc = None if rng.random() < 0.05 else rng.randrange(-1, 300)
        out.append((seq, sid, clock - late, vc))
        if rng.random() < 0.02:
            out.append((seq + 100000, sid, clock - late, vc))
    return spark.createDataFrame(out, "seq bigint, id string, ts bigint, vc int")


def land_and_run(spark, df, order, chunks, sentinel, job, scratch):
    landing, sink, checkpoint = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step)).write.mode("append").parquet(landing)
        job(spark, landing, sink, checkpoint)
    if sentinel is not None:
        sentinel.write.mode("append").parquet(landing)
        job(spark, landing, sink, checkpoint)
    return sink


def reading_sentinel(spark):
    return spark.createDataFrame([(10**9, END, END_MS, 0)], "seq bigint, id string, ts bigint, vc int")


def without_end(df, col="id"):
    return df.where(F.col(col).isNull() | (F.col(col) != END))


@pytest.fixture(scope="module")
def readings(spark):
    return made_up_readings(spark)


def timed(df):
    return df.where(F.col("ts").isNotNull()).withColumn("t", epoch_ms_to_second_time("ts"))


def test_changelog_stream_equals_batch(spark, readings, scratch):
    sink = land_and_run(spark, readings, "seq", 3, None, streams.run_sensor_changelog, scratch)
    want = retract_changelog(readings, ["id"], "seq", "vc", block_rows=64).select("id", "seq", "n", "is_add", "vc_sum")
    assert rows(read_file_sink(spark, sink)) == rows(want)


def test_row_frame_stream_equals_batch(spark, readings, scratch):
    sink = land_and_run(
        spark, readings, "seq", 3, reading_sentinel(spark),
        lambda s, l, o, c: streams.run_sensor_row_frame(s, l, o, c, delay="3 days"), scratch,
    )
    df = readings.where(F.col("ts").isNotNull()).withColumn("t_s", floor_div("ts", 1000))
    want = previous_row_frame(df, "id", ["t_s", "seq"], "t_s", "vc", 600).select("seq", "id", "vc", "cnt", "vc_sum")
    assert rows(without_end(read_file_sink(spark, sink))) == rows(want)


@pytest.mark.parametrize("job", ["changelog", "row_frame"])
def test_many_sensors_share_a_call(spark, readings, scratch, job, monkeypatch):
    """Calls of the state function must not grow with the number of sensors."""
    calls = spark.sparkContext.accumulator(0)
    plain = stateful._quiet
    monkeypatch.setattr(stateful, "_quiet", lambda: (calls.add(1), plain())[1])
    many = spark.range(3000).selectExpr("id AS seq", "concat('s', id) AS id", "1772409600000 + id AS ts", "CAST(id AS INT) AS vc")
    run = {"changelog": streams.run_sensor_changelog, "row_frame": streams.run_sensor_row_frame}[job]
    sink = land_and_run(spark, many, "seq", 1, reading_sentinel(spark), run, scratch)
    assert without_end(read_file_sink(spark, sink)).count() == 3000
    assert 0 < calls.value <= 1000


def made_up_logins(spark, n=1200, seed=5):
    """Made-up login attempts with failure bursts, ties, odd flags and out-of-order arrival."""
    rng = random.Random(seed)
    out, clock, seq = [], 1_772_409_600, 0
    for _ in range(n):
        clock += rng.randrange(0, 3)
        user = "u_hot" if rng.random() < 0.3 else f"u{rng.randrange(15)}"
        burst = rng.randrange(1, 6)
        for j in range(burst):
            flag = rng.choice(["fail", "fail", "fail", "success", "FAIL", "fail ", "locked", None])
            t = clock + j * rng.randrange(0, 3) - rng.choice([0, 0, 0, rng.randrange(0, 3000)])
            text = rng.choice([str(t), str(t), f" {t}", "n/a", "", "1.77e9"])
            out.append((seq, user, "10.0.0.1", flag, text))
            seq += 1
    return spark.createDataFrame(out, "seq bigint, userId string, ip string, flag string, eventTime string")


@pytest.fixture(scope="module")
def login_rows(spark):
    return made_up_logins(spark)


def login_sentinel(spark):
    return spark.createDataFrame([(10**9, END, "0.0.0.0", "success", str(END_MS // 1000))], "seq bigint, userId string, ip string, flag string, eventTime string")


def test_pairs_stream_equals_batch(spark, login_rows, scratch):
    sink = land_and_run(
        spark, login_rows, "seq", 3, login_sentinel(spark),
        lambda s, l, o, c: streams.run_login_pairs(s, l, o, c, delay="1 day"), scratch,
    )
    fail = F.col("flag") == "fail"
    want = adjacent_pairs(login_events(login_rows), "userId", "t", "seq", fail, fail, 5, ["seq", "userId", "ip", "flag", "eventTime"], 60)
    got = rows(without_end(read_file_sink(spark, sink), "userId"))
    assert got == rows(want)
    assert sum(got.values()) > 10


def test_buffered_rows_are_one_value_of_state():
    columns = {"user": "object", "t": "int64", "failed": "bool", "ip": "object", "note": "object"}
    new = pd.DataFrame({"user": [2**60 + 1, None, 7], "t": [3, 1, 1], "failed": [True, None, False], "ip": ["a", None, ""], "note": [None] * 3}, dtype="object")
    want = [(2**60 + 1, 3, True, "a", None), (None, 1, False, None, None), (7, 1, False, "", None)]
    stored = stateful._stored(stateful._with_state(columns, iter([new]), None))
    assert isinstance(stored, bytes)
    back = stateful._with_state(columns, iter([new[:0]]), stored)
    assert list(back.itertuples(index=False, name=None)) == want
    assert len(stateful._with_state(columns, iter([new]), stored)) == 6


def test_pairs_stream_keeps_missing_texts_and_repeated_rows(spark, login_rows, scratch):
    odd = login_rows.withColumn("ip", F.lit(None).cast("string")).withColumn("userId", F.expr("nullif(userId, 'u3')"))
    twice = odd.unionByName(odd.where("seq % 5 = 0"))
    sink = land_and_run(
        spark, twice, "seq", 2, login_sentinel(spark),
        lambda s, l, o, c: streams.run_login_pairs(s, l, o, c, delay="1 day"), scratch,
    )
    fail = F.col("flag") == "fail"
    want = adjacent_pairs(login_events(twice), "userId", "t", "seq", fail, fail, 5, ["seq", "userId", "ip", "flag", "eventTime"], 60)
    assert rows(without_end(read_file_sink(spark, sink), "userId")) == rows(want)


def test_alerts_stream_equals_batch(spark, login_rows, scratch):
    sink = land_and_run(
        spark, login_rows, "seq", 3, login_sentinel(spark),
        lambda s, l, o, c: streams.run_login_alerts(s, l, o, c, delay="1 day"), scratch,
    )
    want = failure_alerts(login_events(login_rows), "userId", "t", F.col("flag") == "fail", F.col("flag") == "success", 3, 5, 60)
    got = rows(without_end(read_file_sink(spark, sink), "userId"))
    assert got == rows(want)
    assert sum(got.values()) > 3


def test_alerts_stream_keeps_missing_flags_and_repeated_rows(spark, login_rows, scratch):
    odd = login_rows.withColumn("flag", F.expr("CASE WHEN seq % 7 > 0 THEN flag END")).withColumn("userId", F.expr("nullif(userId, 'u3')"))
    twice = odd.unionByName(odd.where("seq % 5 = 0"))
    sink = land_and_run(
        spark, twice, "seq", 2, login_sentinel(spark),
        lambda s, l, o, c: streams.run_login_alerts(s, l, o, c, delay="1 day"), scratch,
    )
    want = failure_alerts(login_events(twice), "userId", "t", F.col("flag") == "fail", F.col("flag") == "success", 3, 5, 60)
    got = rows(without_end(read_file_sink(spark, sink), "userId"))
    assert got == rows(want)
    assert sum(got.values()) > 3


def made_up_messages(spark, n=400):
    """Made-up sensor JSON messages over four partitions, some delivered twice, some malformed."""
    rng = random.Random(11)
    out, base = [], datetime.datetime(2026, 3, 2)
    for i in range(n):
        p = i % 4
        value = rng.choice(
            [
                f'{{"id":"sensor_0000001","ts":{1772409600000 + i * 1000},"vc":{i}}}',
                f'{{"id":"sensor_0000002","ts":{1772409600000 + i * 1000},"vc":{i}}}',
                f'{{"id":"sensor_0000001","ts":"{i}"}}',
                None,
            ]
        )
        row = (None, None if value is None else value.encode(), "sensor", p, i // 4, base + datetime.timedelta(seconds=i), 0)
        out.append(row)
        if rng.random() < 0.05:
            out.append(row)
    return spark.createDataFrame(out, TOPIC_SCHEMA)


def test_relay_restart_delivers_each_message_once(spark, scratch):
    m = made_up_messages(spark)
    sink = land_and_run(spark, m, "offset", 2, None, streams.run_filtered_relay, scratch)
    value = F.col("value").cast("string")
    got = read_file_sink(spark, sink).select(
        F.get_json_object(value, "$.src_partition").alias("p"), F.get_json_object(value, "$.src_offset").alias("o")
    )
    offsets = [(r["p"], r["o"]) for r in got.collect()]
    assert len(offsets) == len(set(offsets))
    # a rerun on the same checkpoint with no new input adds nothing
    streams.run_filtered_relay(spark, f"{scratch}/landing", sink, f"{scratch}/checkpoint")
    assert read_file_sink(spark, sink).count() == len(offsets)
    valid_hits = m.dropDuplicates(["topic", "partition", "offset"]).where(
        F.col("value").cast("string").rlike('^\\{"id":"sensor_0000001","ts":[0-9]+,"vc"')
    )
    assert len(offsets) == valid_hits.count()


def test_bucketed_file_sink_commits_once(spark, scratch):
    m = made_up_messages(spark).withColumn("topic", F.lit("person_names"))
    clock = F.to_utc_timestamp(F.lit("2021-07-29 16:05:00").cast("timestamp_ntz"), "UTC")
    landing, sink, chk = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/checkpoint"
    m.write.parquet(landing)
    for _ in range(2):
        streams.run_bucketed_files(spark, landing, sink, chk, fmt="orc", clock=clock)
    back = spark.read.orc(sink)
    assert back.count() == m.dropDuplicates(["topic", "partition", "offset"]).count()
    assert [r[0] for r in back.select("dt").distinct().collect()] == ["2021-07-30_00_05"]


def test_continuous_trigger_and_console_sink(spark, readings, scratch):
    from tidewater.streaming.sinks import console_sink

    landing, sink, chk = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/chk"
    readings.write.parquet(landing)
    query = streams.run_sensor_windows(spark, landing, sink, chk, "1 minute", delay="3 days", interval="1 second")
    try:
        query.processAllAvailable()
        consumed = sum(p["numInputRows"] for p in query.recentProgress)
    finally:
        query.stop()
    assert consumed == readings.count()
    printing = console_sink(streams.timed_reading_stream(spark, landing), rows=3).trigger(availableNow=True).start()
    printing.awaitTermination()
    assert printing.exception() is None


def test_pattern_streams_across_many_bucket_edges(spark, login_rows, scratch):
    fail = F.col("flag") == "fail"
    sink = land_and_run(
        spark, login_rows, "seq", 2, login_sentinel(spark),
        lambda s, l, o, c: streams.run_login_pairs(s, l, o, c, delay="1 day", block_seconds=7), f"{scratch}/pairs",
    )
    want = adjacent_pairs(login_events(login_rows), "userId", "t", "seq", fail, fail, 5, ["seq", "userId", "ip", "flag", "eventTime"], 60)
    assert rows(without_end(read_file_sink(spark, sink), "userId")) == rows(want)
    sink = land_and_run(
        spark, login_rows, "seq", 2, login_sentinel(spark),
        lambda s, l, o, c: streams.run_login_alerts(s, l, o, c, delay="1 day", block_seconds=6), f"{scratch}/alerts",
    )
    want = failure_alerts(login_events(login_rows), "userId", "t", fail, F.col("flag") == "success", 3, 5, 60)
    assert rows(without_end(read_file_sink(spark, sink), "userId")) == rows(want)


def test_bucket_shorter_than_the_pattern_bound_is_refused(spark, login_rows):
    from tidewater.streaming.stateful import alerts_stream

    df = login_events(login_rows).withColumn("et", F.timestamp_seconds("t")).withColumn("f", F.lit(True)).withColumn("s", F.lit(False))
    with pytest.raises(ValueError):
        alerts_stream(df, "userId", "et", "t", "f", "s", 3, 10, "1 day", block_seconds=5)
