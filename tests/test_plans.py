"""Physical plans: no Python in batch jobs, filters and columns pushed into the scan,
no full-table single-partition step, one shuffle where one is enough."""

from __future__ import annotations

import os

import pytest

from tidewater.operators import ordered
from tidewater.plans import csv, logins, sensors


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def small_blocks(monkeypatch):
    """Cut the larger keys of the test tables, as those of large tables are."""
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 50)


def test_window_sums_aggregate_before_the_shuffle(spark, folder):
    text = plan(sensors.sensor_tumble_sum(spark, folder))
    assert "partial_sum" in text
    assert text.count("Exchange hashpartitioning") == 1


def windows_over_whole_table(text: str) -> list[str]:
    """Window nodes not partitioned by a block whose input is not an aggregate (whole-table windows)."""
    lines = text.splitlines()
    found = []
    for i, line in enumerate(lines):
        body = line.lstrip(" :+-")
        if not body.startswith("Window ["):
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        subtree = []
        for nxt in lines[i + 1 :]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            subtree.append(nxt)
        if "_tw_block" not in body and "_tw_blk" not in body and not any("Aggregate" in x for x in subtree):
            found.append(body[:200])
    return found


@pytest.mark.parametrize(
    "job", [sensors.sensor_row_frame, sensors.sensor_sum_changelog, sensors.values_group_sum_changelog, logins.login_fail_pairs, logins.login_fail_alerts, csv.csv_row_frame_sum]
)
def test_ordered_jobs_never_sort_a_large_key_alone(spark, folder, small_blocks, job):
    # full-table windows run per key and block; windows by key alone only see block summaries
    assert windows_over_whole_table(plan(job(spark, folder))) == []


def test_global_watermark_uses_a_single_partition_only_for_block_summaries(spark, folder, small_blocks):
    text = plan(sensors.watermark_delay(spark, folder))
    single = [line for line in text.splitlines() if "SinglePartition" in line]
    assert len(single) == 1
    below = text.split("SinglePartition", 1)[1]
    assert "HashAggregate" in below.split("Exchange", 1)[0] or "HashAggregate" in below[:600]


def test_alerts_sum_up_seconds_before_the_first_of_two_shuffles(spark, folder):
    text = plan(logins.login_fail_alerts(spark, folder))
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_count" in text.rsplit("Exchange hashpartitioning", 1)[1]


def test_whole_table_window_check_catches_a_plain_window(spark, folder):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    r = sensors.readings(spark, folder)
    naive = r.withColumn("p", F.lag("vc").over(Window.partitionBy("id").orderBy("ts", "seq")))
    assert windows_over_whole_table(plan(naive))


def test_rebalance_is_even_whatever_the_skew(spark, folder):
    from pyspark.sql import functions as F

    df = sensors.rebalance_even(spark, folder, partitions=8)
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    total = sum(sizes)
    assert len(sizes) == 8 and total == sensors.readings(spark, folder).count()
    assert all(0.9 <= s * 8 / total <= 1.1 for s in sizes)


def test_limit_rows_are_whole_distinct_readings(spark, folder):
    got = sensors.limit_rows(spark, folder, 10)
    assert got.count() == 10 and got.select("seq").distinct().count() == 10
    assert got.exceptAll(sensors.readings(spark, folder).select(*sensors.READING_COLUMNS)).count() == 0
