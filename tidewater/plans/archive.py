"""One archive of sensor readings from the readings table, CSV lines and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import YEAR_1, YEAR_9999_END, epoch_ms_to_event_time, wall_clock_in_zone
from tidewater.functions.util import floor_div
from tidewater.plans.csv import CSV_EVENT_TIME_TABLE_SQL
from tidewater.plans.topics import SENSOR_MESSAGES_CHECKED_SQL
from tidewater.session import new_job_dir
from tidewater.sources.csv_lines import parse_sensor_lines
from tidewater.sources.tables import read_table
from tidewater.sources.topics import decode_sensor_json

INPUTS = ("table", "files", "topic")
_SCHEMA = "id string, ts bigint, vc int, source string, dt string"


def archive_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Readings of all inputs with their ``source``, and what is set aside: ``source, input, reason``."""
    lines, bad_lines = parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))
    messages, bad_messages = decode_sensor_json(read_table(spark, data_dir, "sensor_messages"))
    frames = zip(INPUTS, (read_table(spark, data_dir, "readings"), lines, messages))
    table, files, topic = (df.select("id", "ts", "vc", F.lit(name).alias("source")) for name, df in frames)
    rows = table.unionByName(files).unionByName(topic)
    placed = F.col("ts").isNotNull() & floor_div("ts", 1000).between(YEAR_1, YEAR_9999_END)
    reason = F.when(F.col("id").isNull(), "no_id").when(F.col("ts").isNull(), "no_time").when(~placed, "time_out_of_range")
    judged = rows.withColumn("reason", reason)
    aside = (
        judged.where(F.col("reason").isNotNull())
        .select("source", F.to_json(F.struct("id", "ts", "vc")).alias("input"), "reason")
        .unionByName(bad_lines.select(F.lit("files").alias("source"), F.col("line").alias("input"), "reason"))
        .unionByName(bad_messages.select(F.lit("topic").alias("source"), F.col("value").cast("string").alias("input"), "reason"))
    )
    day = F.date_format(wall_clock_in_zone(epoch_ms_to_event_time("ts"), "UTC"), "yyyy-MM-dd")
    return judged.where(F.col("reason").isNull()).drop("reason").withColumn("dt", day), aside


def _stored(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def update_archive(rows: DataFrame, archive: str) -> None:
    """Add to the table at ``archive`` the readings that it doesn't hold yet from the same source.

    Only the days of the new readings are compared. Rows are clustered by day before they are written. A
    busy day is split over as many tasks as its size needs, since each task sorts all its rows by day.
    """
    spark = rows.sparkSession
    fresh = rows.distinct()
    if _stored(spark, archive):
        days = [r["dt"] for r in rows.select("dt").distinct().collect()]
        held = spark.read.schema(_SCHEMA).parquet(archive).where(F.col("dt").isin(days)).toDF(*[f"_{c}" for c in rows.columns])
        fresh = fresh.join(held, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns], "left_anti")
    fresh.hint("rebalance", "dt").write.mode("append").partitionBy("dt").parquet(archive)


def sensor_archive(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Every distinct reading of table, CSV files and topic, with its UTC day and the inputs that had it.

    The archive is a table partitioned by ``dt`` (a new one in the shared folder by default);
    unusable input is added to ``<archive>_rejected`` with a reason, each distinct one once.
    """
    archive = archive or f"{new_job_dir(spark, 'sensor_archive')}/readings"
    rows, aside = archive_rows(spark, data_dir)
    update_archive(rows, archive)
    rejected = f"{archive}_rejected"
    fresh = aside.subtract(spark.read.schema(aside.schema).parquet(rejected)) if _stored(spark, rejected) else aside.distinct()
    fresh.write.mode("append").parquet(rejected)
    held = spark.read.schema(_SCHEMA).parquet(archive)
    came = [F.max(F.col("source") == name).alias(f"in_{name}") for name in INPUTS]
    return held.groupBy("id", "ts", "vc", "dt").agg(*came)


SENSOR_ARCHIVE_SQL = f"""
WITH a AS (
  SELECT id, ts, vc, 'table' AS source FROM readings
  UNION ALL SELECT id, ts, vc, 'files' FROM ({CSV_EVENT_TIME_TABLE_SQL})
  UNION ALL SELECT id, ts, vc, 'topic' FROM ({SENSOR_MESSAGES_CHECKED_SQL}) WHERE reason IS NULL
)
SELECT id, ts, vc, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt, bool_or(source = 'table') AS in_table,
       bool_or(source = 'files') AS in_files, bool_or(source = 'topic') AS in_topic
FROM a WHERE id IS NOT NULL AND ts BETWEEN {YEAR_1}000 AND {YEAR_9999_END}999 GROUP BY ALL
"""
