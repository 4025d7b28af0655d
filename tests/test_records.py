"""Parsing and record functions on made-up edge cases."""

from __future__ import annotations

import datetime
import json
from collections import Counter

from pyspark.sql import functions as F

from tidewater.functions.records import random_int, struct_to_json
from tidewater.functions.time import epoch_text_to_time, format_clock, time_bucket_dir, time_bucket_label
from tidewater.operators.cdc import flatten, topic_name_parts
from tidewater.plans.names import STUDENT_SCHEMA, conform_schema, person_records, student_records
from tidewater.sources.csv_lines import parse_sensor_lines
from tidewater.sources.topics import TOPIC_SCHEMA, decode_sensor_json, drop_redeliveries, from_offsets


def test_csv_line_rules(spark):
    # made-up lines for the test, several deliberately malformed
    lines = [
        ("a", 1, "sensor_01,10000,5"),
        ("a", 2, "id,ts,vc"),  # header
        ("a", 3, "   "),  # blank: skipped
        ("a", 4, "sensor_01,10000,5\r"),  # trailing CR
        ("a", 5, "sensor_01,10000,"),  # empty vc
        ("a", 6, "sensor_01,10000"),  # two fields
        ("a", 7, "sensor_01,10000,5,6"),  # four fields
        ("a", 8, "sensor_01,100x0,5"),  # letter in ts
        ('a', 9, '"sensor_02",-1500,7'),  # quoted id, negative ts
        ("a", 10, " sensor_01 ,10000,5"),  # spaces stay in the id
        ("a", 11, "sensor_01, 10000,5"),  # space in ts
        ("a", 12, "sensor_01,10000,5.5"),  # decimal vc
        ("a", 13, ",10000,5"),  # empty id
        ("a", 14, "sensor_01,+20000,99999999999"),  # vc beyond int
        ("a", 15, "sensor_01,10000,5\r\r"),  # only one CR is ignored
    ]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    valid, rejected = parse_sensor_lines(df)
    got = {r["line_no"]: (r["id"], r["ts"], r["vc"]) for r in valid.collect()}
    assert got == {
        1: ("sensor_01", 10000, 5),
        4: ("sensor_01", 10000, 5),
        5: ("sensor_01", 10000, None),
        9: ("sensor_02", -1500, 7),
        10: (" sensor_01 ", 10000, 5),
        13: (None, 10000, 5),
    }
    reasons = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert reasons == {2: "bad_ts", 6: "field_count", 7: "field_count", 8: "bad_ts", 11: "bad_ts", 12: "bad_vc", 14: "bad_vc", 15: "bad_vc"}


def frame(spark, values, topic="sensor"):
    rows = [
        (None, None if v is None else v.encode("utf-8"), topic, 0, i, datetime.datetime(2026, 3, 2), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_sensor_json_validation(spark):
    # made-up message values for the test, several deliberately malformed
    values = [
        '{"id":"s","ts":10,"vc":3}',
        '{"vc":3,"ts":10,"id":"s","extra":[1]}',  # order and extra fields are free
        '{"id":"s","ts":10}',  # vc absent
        '{"id":"s","ts":10,"vc":null}',
        '{"id":"s","ts":10,"va":4}',  # misspelt field: vc absent
        None,
        '{"id":"s","ts":10',  # truncated
        "[1,2]",  # not an object
        '{"id":"s","ts":"10","vc":3}',  # quoted number
        '{"id":"s","ts":10,"vc":3.5}',  # decimal vc
        '{"id":7,"ts":10,"vc":3}',  # numeric id
        '{"id":"s","ts":10,"vc":99999999999}',  # vc beyond int
    ]
    valid, rejected = decode_sensor_json(frame(spark, values))
    assert {r["offset"]: (r["id"], r["ts"], r["vc"]) for r in valid.collect()} == {
        0: ("s", 10, 3),
        1: ("s", 10, 3),
        2: ("s", 10, None),
        3: ("s", 10, None),
        4: ("s", 10, None),
    }
    assert {r["offset"]: r["reason"] for r in rejected.collect()} == {
        5: "null_value",
        6: "bad_json",
        7: "bad_json",
        8: "bad_field",
        9: "bad_field",
        10: "bad_field",
        11: "bad_field",
    }


def test_stored_offsets(spark):
    f = frame(spark, ["a"] * 6).union(frame(spark, ["b"] * 3, topic="other"))
    kept = from_offsets(f, {"sensor": {"0": 4}})
    assert sorted((r["topic"], r["offset"]) for r in kept.collect()) == [
        ("other", 0), ("other", 1), ("other", 2), ("sensor", 4), ("sensor", 5)
    ]


def test_redelivery_dedup_keeps_repeated_values(spark):
    f = frame(spark, ["x", "x", "y"])
    doubled = f.union(f.where(F.col("offset") == 1))
    assert sorted(r["offset"] for r in drop_redeliveries(doubled).collect()) == [0, 1, 2]


def test_epoch_text(spark):
    df = spark.createDataFrame([(" 1772409781",), ("1.77e9",), ("n/a",), ("",), (None,), ("-5",)], "e string")
    got = [r[0] for r in df.select(epoch_text_to_time("e")).collect()]
    utc = datetime.timezone.utc
    assert [None if g is None else int(g.replace(tzinfo=utc).timestamp()) for g in got] == [1772409781, None, None, None, None, -5]


def test_bucket_labels(spark):
    df = spark.createDataFrame([(datetime.datetime(2021, 7, 29, 16, 5),)], "c timestamp")
    r = df.select(
        time_bucket_dir("c", "Asia/Shanghai", "yyyy-MM-dd_HH_mm").alias("m"),
        time_bucket_label("c", "Asia/Shanghai", "yyyy-MM-dd_HH").alias("h"),
        format_clock("c").alias("f"),
    ).first()
    assert (r["m"], r["h"], r["f"]) == ("dt=2021-07-30_00_05", "2021-07-30_00", "2021/07/29-16")


def test_bucket_label_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2021, 7, 29, 16, 5),)], "c timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        label = df.select(time_bucket_label("c", "Asia/Shanghai", "yyyy-MM-dd_HH_mm")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert label == "2021-07-30_00_05"


def test_random_int_is_seeded_and_even(spark):
    df = spark.range(20000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    a = [r[0] for r in df.select(random_int(100, 3, "topic", "partition", "offset")).collect()]
    b = [r[0] for r in df.repartition(5).orderBy("offset").select(random_int(100, 3, "topic", "partition", "offset")).collect()]
    assert a == b
    counts = Counter(a)
    assert set(counts) == set(range(100))
    assert all(100 <= c <= 300 for c in counts.values())


def test_person_and_student_records(spark):
    # made-up names for the test
    f = frame(spark, ["Ana", "", None, "  emoji 🙂 "], topic="person_names")
    people = person_records(f).orderBy("offset").collect()
    assert [p["name"] for p in people] == ["Ana", "", "  emoji 🙂 "]
    assert all(0 <= p["age"] < 100 for p in people)
    assert json.loads(people[0]["ws"]) == {"id": "sensor_01", "ts": 100, "vc": 10}
    students = student_records(f)
    assert students.count() == 4
    conformed = conform_schema(students.select("db", F.col("age").cast("bigint").alias("age"), "is_cool", "name", "offset"))
    assert [(f.name, f.dataType) for f in conformed.schema] == [(f.name, f.dataType) for f in STUDENT_SCHEMA]
    assert conformed.first() == ("zs", 1, True, 0.000001)


def test_struct_to_json_round_trip(spark):
    df = spark.createDataFrame([("sénsor_ü", 5, None), ("x", None, 3)], "id string, ts bigint, vc int")
    got = [json.loads(r[0]) for r in df.select(struct_to_json("id", "ts", "vc")).collect()]
    assert got == [{"id": "sénsor_ü", "ts": 5}, {"id": "x", "vc": 3}]


def test_change_event_flatten(spark):
    # made-up change events for the test
    def event(op, before, after):
        return json.dumps({"op": op, "before": before, "after": after, "ts_ms": 1})

    values = [
        event("r", None, {"id": 1, "name": "a"}),
        event("c", None, {"id": 2, "name": "b"}),
        event("u", {"id": 2, "name": "b"}, {"id": 2, "name": "c"}),
        event("d", {"id": 1, "name": "a"}, None),
        None,  # tombstone
    ]
    f = frame(spark, values, topic="src.shop.student")
    out = {r["offset"]: r for r in flatten(f, ["shop"], ["shop.student"]).collect()}
    assert sorted(out) == [0, 1, 2, 3]
    assert [out[i]["operation"] for i in range(4)] == ["read", "create", "update", "delete"]
    assert [json.loads(out[i]["data"]) for i in range(4)] == [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}, {"id": 2, "name": "c"}, {}]
    assert {(r["database"], r["table"]) for r in out.values()} == {("shop", "student")}
    assert flatten(f, ["shop"], ["shop.course"]).count() == 0
    assert flatten(f, ["shop"], []).count() == 4


def test_topic_name_parts(spark):
    df = spark.createDataFrame([("a.b.c",), ("a.B",), ("x",)], "topic string")
    got = {r["topic"]: (r["server"], r["database"], r["table"]) for r in topic_name_parts(df).collect()}
    assert got == {"a.b.c": ("a", "b", "c"), "a.B": ("a", "B", None), "x": ("x", None, None)}


def test_read_topic_from_stored_records(spark, scratch):
    from tidewater.sources.topics import read_topic

    f = frame(spark, ["a", "b", "c", "d"]).union(frame(spark, ["x"], topic="other"))
    f.write.parquet(f"{scratch}/topics")
    batch = read_topic(spark, "sensor", path=f"{scratch}/topics", starting_offsets={"sensor": {"0": 2}})
    assert sorted(r["offset"] for r in batch.collect()) == [2, 3]
    stream = read_topic(spark, ["sensor", "other"], path=f"{scratch}/topics", streaming=True)
    assert stream.isStreaming and stream.columns == list(TOPIC_SCHEMA.fieldNames())


def test_random_age_over_the_name_table(spark, data_root):
    import os

    from tidewater.plans.names import random_age

    folder = os.path.join(data_root, "sf0.1")
    first = {(r["topic"], r["partition"], r["offset"], r["age"]) for r in random_age(spark, folder).collect()}
    again = {(r["topic"], r["partition"], r["offset"], r["age"]) for r in random_age(spark, folder).collect()}
    assert first == again
    ages = Counter(a for *_, a in first)
    share = sum(ages.values()) / 100
    assert sum(ages.values()) >= 10_000
    assert set(ages) == set(range(100)) and all(0.5 * share <= c <= 1.5 * share for c in ages.values())


def test_broker_reads_go_through_the_kafka_source(spark):
    import pytest

    from tidewater.plans.streams import Broker, topic_stream

    try:
        stream = topic_stream(spark, Broker("localhost:9092", ("sensor",), "earliest"))
    except Exception as exc:
        assert "kafka" in str(exc).lower()
    else:
        assert stream.isStreaming and "value" in stream.columns
    with pytest.raises(ValueError):
        from tidewater.sources.topics import read_topic

        read_topic(spark, "sensor")
