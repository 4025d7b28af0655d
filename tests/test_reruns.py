"""Running a job again over the same input adds and changes nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidewater.plans import archive, cdc, streams


def test_archive_of_the_same_input_stays_the_same(spark, data_root, scratch):
    first = Counter(archive.sensor_archive(spark, f"{data_root}/sf0.001", f"{scratch}/readings").collect())
    stored = [spark.read.parquet(f"{scratch}/readings{x}").count() for x in ("", "_rejected")]
    assert Counter(archive.sensor_archive(spark, f"{data_root}/sf0.001", f"{scratch}/readings").collect()) == first
    assert [spark.read.parquet(f"{scratch}/readings{x}").count() for x in ("", "_rejected")] == stored
    reasons = {r[0] for r in spark.read.parquet(f"{scratch}/readings_rejected").select("reason").distinct().collect()}
    assert {"no_time", "bad_ts", "bad_json"} <= reasons


def test_a_busy_day_is_written_by_as_many_tasks_as_its_size_needs(spark, scratch):
    ids, ms = F.concat(F.lit("s"), F.col("id") % 1000), F.lit(1772409600000) + F.col("id")
    rows = spark.range(0, 60000, 1, 8).select(
        ids.alias("id"), ms.alias("ts"), F.lit(1).alias("vc"), F.lit("table").alias("source"), F.lit("2026-03-02").alias("dt")
    )
    # small tasks stand for a large day
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        archive.update_archive(rows, f"{scratch}/busy")
        archive.update_archive(rows.where("false"), f"{scratch}/none")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    stored = spark.read.parquet(f"{scratch}/busy")
    assert stored.count() == 60000
    most = stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert most < 60000 / 5
    archive.update_archive(rows, f"{scratch}/none")
    assert spark.read.parquet(f"{scratch}/none").count() == 60000


def test_events_that_come_again_leave_the_table_as_it_is(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    snapshot, changes = cdc.student_snapshot(spark, folder), cdc.change_events(spark, folder)
    middle = changes.agg(F.percentile_approx("offset", 0.5)).first()[0]
    for part in (changes.where(F.col("offset") > middle), changes.where(F.col("offset") <= middle), changes):
        part.write.mode("append").parquet(f"{scratch}/landing")
        streams.run_table_changes(spark, f"{scratch}/landing", snapshot, cdc.STUDENT_TOPIC, f"{scratch}/log", f"{scratch}/chk", files_per_batch=2)
    got = streams.read_table_state(spark, snapshot, f"{scratch}/log")
    assert Counter(got.collect()) == Counter(cdc.cdc_current_state(spark, folder).collect())
