"""Headerless CSV files: declared schema, the SQL-declared file table, and CSV streams."""

from __future__ import annotations

import datetime
import os
from tidewater.plans import streams
from tidewater.sources.csv_lines import read_sensor_files, register_sensor_file_table
from tidewater.streaming.sinks import read_file_sink

# Made-up readings as (sensor number, seconds, level), in arrival order. The ninth and the eleventh
# come after readings of much later times.
CSV = [
    (8, 12, 6), (3, 40, 11), (8, 58, 2), (5, 64, 30), (3, 61, 9), (8, 33, 4), (5, 119, 1),
    (2, 130, 15), (3, 50, 7), (5, 125, 12), (2, 95, 3), (8, 310, 5), (3, 305, 10),
]
SENTINEL = (9, 9999, 0)


def write_lines(folder: str, name: str, triples) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for n, s, v in triples:
            f.write(f"sensor_0{n},{s * 1000},{v}\n")


def as_triples(df):
    utc = datetime.timezone.utc
    return sorted((int(r["id"][-1]), int(r["wStart"].replace(tzinfo=utc).timestamp()), r["vc_sum"]) for r in df.collect())


def test_files_with_carriage_returns_and_file_table(spark, scratch):
    folder = f"{scratch}/csv"
    write_lines(folder, "sensor.csv", CSV)
    with open(os.path.join(folder, "more.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("sensor_07,300000,5\r\nsensor_01,12x,5\r\n")  # the second line is deliberately malformed
    valid, rejected = read_sensor_files(spark, folder)
    assert [tuple(r) for r in valid.where("id = 'sensor_07'").collect()] == [("sensor_07", 300000, 5)]
    assert [(r["line"].strip(), r["reason"]) for r in rejected.collect()] == [("sensor_01,12x,5", "bad_ts")]
    table = register_sensor_file_table(spark, "sensor_files", folder)
    assert spark.table("sensor_files_rejected").count() == 1
    got = spark.sql(
        "SELECT id, window(t, '60 seconds').start AS wStart, sum(vc) AS vc_sum FROM sensor_files "
        "WHERE id <> 'sensor_07' GROUP BY 1, 2"
    )
    assert as_triples(got) == BATCH
    assert "t" in table.columns


def run_batches(spark, scratch, batches):
    landing, sink, chk = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/chk"
    for i, rows in enumerate(batches):
        write_lines(landing, f"part-{i:03d}.csv", rows)
        streams.run_csv_windows(spark, landing, sink, chk, "60 seconds", delay="5 seconds")
    return as_triples(read_file_sink(spark, sink))


# (sensor number, window start, sum), added up by hand
BATCH = [(2, 60, 3), (2, 120, 15), (3, 0, 18), (3, 60, 9), (3, 300, 10), (5, 60, 31), (5, 120, 12), (8, 0, 12), (8, 300, 5)]
#: Without the two late readings: their windows, which end at 60 and 120, closed when the eighth had come.
ON_TIME = [(2, 120, 15), (3, 0, 11), (3, 60, 9), (3, 300, 10), (5, 60, 31), (5, 120, 12), (8, 0, 12), (8, 300, 5)]


def test_stream_without_sentinel_emits_only_closed_windows(spark, scratch):
    assert run_batches(spark, scratch, [CSV]) == [r for r in BATCH if r[1] < 300]


def test_stream_with_sentinel_equals_batch(spark, scratch):
    got = [t for t in run_batches(spark, scratch, [CSV, [SENTINEL]]) if t[0] != 9]
    assert got == BATCH


def test_stale_rows_in_the_advancing_batch_count(spark, scratch):
    got = [t for t in run_batches(spark, scratch, [CSV[:4], CSV[4:], [SENTINEL]]) if t[0] != 9]
    assert got == BATCH


def test_stale_rows_after_the_watermark_passed_are_dropped(spark, scratch):
    # each pass ends once the advanced watermark is recorded, so the next pass drops both late readings
    got = [t for t in run_batches(spark, scratch, [CSV[:8], CSV[8:], [SENTINEL]]) if t[0] != 9]
    assert got == ON_TIME


def test_stale_rows_two_batches_later_are_dropped(spark, scratch):
    got = [t for t in run_batches(spark, scratch, [CSV[:7], CSV[7:8], CSV[8:], [SENTINEL]]) if t[0] != 9]
    assert got == ON_TIME


def test_csv_jobs_set_rejected_lines_aside(spark, data_root, scratch):
    from helpers import rows
    from tidewater.plans import csv as csv_jobs

    folder = os.path.join(data_root, "sf0.01")
    csv_jobs.csv_tumble_minute_sum(spark, folder, quarantine=f"{scratch}/rejects")
    written = spark.read.parquet(f"{scratch}/rejects").select("file", "line_no", "line", "reason")
    assert rows(written) == rows(csv_jobs.csv_line_quarantine(spark, folder))


def test_stream_returns_all_its_queries_and_quarantines(spark, scratch):
    write_lines(f"{scratch}/landing", "a.csv", CSV)
    with open(f"{scratch}/landing/b.csv", "w", encoding="utf-8") as f:
        f.write("no reading\n")
    queries = streams.run_csv_windows(
        spark, f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/chk", quarantine=f"{scratch}/bad", interval="1 second", files_per_batch=1
    )
    assert len(queries) == 2
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert [(r["line"], r["reason"]) for r in read_file_sink(spark, f"{scratch}/bad").collect()] == [("no reading", "field_count")]
