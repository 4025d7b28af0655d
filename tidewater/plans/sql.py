"""The window jobs written in Spark SQL over named views, for callers who work in SQL.

Each registers the source table as a temporary view with its computed event time and runs
one statement; Catalyst plans them exactly like the DataFrame jobs (partial aggregation
before the shuffle, ``Expand`` for sliding windows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.csv import sensor_file_table
from tidewater.plans.sensors import timed_readings


def _readings_view(spark: SparkSession, data_dir: str, name: str = "sensor_events") -> str:
    timed_readings(spark, data_dir).createOrReplaceTempView(name)
    return name


def tumble_sum_sql(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Per sensor, tumbling-window level sums as one SQL statement."""
    view = _readings_view(spark, data_dir)
    return spark.sql(
        f"""
        SELECT id, window.start AS wStart, window.end AS wEnd, CAST(sum(vc) AS BIGINT) AS vc_sum
        FROM {view}
        GROUP BY id, window(t, '{size}')
        """
    )


def hop_sum_sql(spark: SparkSession, data_dir: str, size: str = "1 minute", slide: str = "30 seconds") -> DataFrame:
    """Per sensor, sliding-window level sums as one SQL statement (note: size before slide)."""
    view = _readings_view(spark, data_dir)
    return spark.sql(
        f"""
        SELECT id, window.start AS wStart, window.end AS wEnd, CAST(sum(vc) AS BIGINT) AS vc_sum
        FROM {view}
        GROUP BY id, window(t, '{size}', '{slide}')
        """
    )


def csv_tumble_sum_sql(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Per sensor, tumbling sums over the declared CSV file table, in SQL."""
    sensor_file_table(spark, data_dir, view="sensor_csv_table")
    return spark.sql(
        f"""
        SELECT id, window.start AS wStart, window.end AS wEnd, CAST(sum(vc) AS BIGINT) AS vc_sum
        FROM sensor_csv_table WHERE t IS NOT NULL
        GROUP BY id, window(t, '{size}')
        """
    )


def group_sum_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total level per sensor in SQL."""
    spark.read.parquet(f"{data_dir.rstrip('/')}/readings.parquet").createOrReplaceTempView("sensor_all_readings")
    return spark.sql("SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor_all_readings GROUP BY id")
