"""Jobs over database change events (``change_events``: a topic frame) and the table
snapshot they start from (``student_snapshot``: table ``campus.student``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.sources.tables import read_table
from tidewater.sources.topics import TOPIC_SCHEMA

STUDENT_TOPIC = "campus_db.campus.student"
DATABASES = ["campus"]
TABLES = ["campus.student"]


def change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_events")


def student_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_snapshot")


def cdc_flatten_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events of the listed databases and tables as flat records ``{operation, data, database, table}``."""
    return cdc.flatten(change_events(spark, data_dir), DATABASES, TABLES)


def cdc_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept change event passed on as one unchanged text record."""
    return cdc.raw_events(change_events(spark, data_dir), DATABASES, TABLES)


def cdc_table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events of the listed databases and ``database.table`` names, unchanged."""
    return cdc.table_filter(change_events(spark, data_dir), DATABASES, TABLES).select(*TOPIC_SCHEMA.fieldNames())


def cdc_start_position(
    spark: SparkSession,
    data_dir: str,
    mode: str = "timestamp",
    timestamp: str = "2026-03-09 00:00:00",
    offsets: dict | None = None,
) -> DataFrame:
    """Change events from a start position instead of a snapshot (default: appended at or after ``timestamp`` UTC)."""
    start = F.lit(f"{timestamp}+00:00").cast("timestamp") if timestamp else None
    return cdc.start_position(change_events(spark, data_dir), mode, start, offsets).select(*TOPIC_SCHEMA.fieldNames())


def topic_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct change-event topics split into server, database and table."""
    topics = change_events(spark, data_dir).select("topic").distinct()
    return cdc.topic_name_parts(topics).select("topic", "server", "database", "table")


def cdc_snapshot_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student snapshot as read events, then the table's change events, as one record set."""
    return cdc.snapshot_union(student_snapshot(spark, data_dir), change_events(spark, data_dir), STUDENT_TOPIC)


def cdc_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``campus.student`` after applying its change events to the snapshot."""
    return cdc.current_state(student_snapshot(spark, data_dir), change_events(spark, data_dir), STUDENT_TOPIC)


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every row of ``campus.student``, with the time span in which it held."""
    history = cdc.row_history(student_snapshot(spark, data_dir), change_events(spark, data_dir), STUDENT_TOPIC)
    return history.select("id", "version", "name", "age", "is_cool", "db", "updated_at", "valid_from", "valid_to")


# ---------------------------------------------------------------- DuckDB statements

_PARTS = """
CASE WHEN len(string_split(topic, '.')) >= 2 THEN string_split(topic, '.')[2] END AS database,
CASE WHEN len(string_split(topic, '.')) >= 3 THEN string_split(topic, '.')[3] END AS "table"
"""

CDC_TABLE_FILTER_SQL = f"""
SELECT key, value, topic, "partition", "offset", timezone('UTC', timestamp) AS timestamp, timestampType FROM (
  SELECT *, {_PARTS} FROM change_events
) WHERE database = 'campus' AND database || '.' || "table" = 'campus.student'
"""

CDC_START_POSITION_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', timestamp) AS timestamp, timestampType FROM change_events
WHERE timestamp >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""

TOPIC_NAME_PARTS_SQL = """
SELECT topic,
  CASE WHEN len(string_split(topic, '.')) >= 1 THEN string_split(topic, '.')[1] END AS server,
  CASE WHEN len(string_split(topic, '.')) >= 2 THEN string_split(topic, '.')[2] END AS database,
  CASE WHEN len(string_split(topic, '.')) >= 3 THEN string_split(topic, '.')[3] END AS "table"
FROM (SELECT DISTINCT topic FROM change_events)
"""

CDC_RAW_STREAM_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM ({CDC_TABLE_FILTER_SQL}) WHERE value IS NOT NULL
"""

# Distinct, non-tombstone events of campus.student with their operation name.
STUDENT_EVENTS_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", key, value, decode(value) AS js,
  CASE json_extract_string(decode(value), '$.op') WHEN 'r' THEN 'read' WHEN 'c' THEN 'create'
       WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS operation,
  json_extract_string(decode(value), '$.op') AS op
FROM ({CDC_TABLE_FILTER_SQL}) WHERE value IS NOT NULL
"""

CDC_FLATTEN_STREAM_SQL = f"""
SELECT topic, "partition", "offset", operation,
  CASE WHEN op = 'd' THEN '{{}}' ELSE CAST(json_extract(js, '$.after') AS VARCHAR) END AS data,
  'campus' AS database, 'student' AS "table"
FROM ({STUDENT_EVENTS_SQL})
"""

CDC_CURRENT_STATE_SQL = f"""
WITH ev AS (
  SELECT CAST(json_extract(decode(key), '$.id') AS BIGINT) AS k, 1 AS src, "partition" AS p, "offset" AS o,
    op = 'd' AS deleted,
    TRY_CAST(json_extract(js, '$.after.id') AS BIGINT) AS id,
    json_extract_string(js, '$.after.name') AS name,
    TRY_CAST(json_extract(js, '$.after.age') AS INTEGER) AS age,
    TRY_CAST(json_extract(js, '$.after.is_cool') AS BOOLEAN) AS is_cool,
    TRY_CAST(json_extract(js, '$.after.db') AS DOUBLE) AS db,
    make_timestamp(TRY_CAST(json_extract(js, '$.after.updated_at') AS BIGINT) * 1000) AS updated_at
  FROM ({STUDENT_EVENTS_SQL}) WHERE op IN ('c', 'u', 'r', 'd')
), snap AS (
  SELECT id AS k, 0 AS src, -1 AS p, -1 AS o, false AS deleted, id, name, age, is_cool, db,
         timezone('UTC', updated_at) AS updated_at
  FROM student_snapshot
), allrows AS (SELECT * FROM snap UNION ALL SELECT * FROM ev),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY src DESC, p DESC, o DESC) AS rn FROM allrows)
SELECT id, name, age, is_cool, db, updated_at FROM ranked WHERE rn = 1 AND NOT deleted
"""

STUDENT_HISTORY_SQL = f"""
WITH ev AS (
  SELECT CAST(json_extract(decode(key), '$.id') AS BIGINT) AS k, "offset" AS o, op <> 'd' AS opens,
    make_timestamp(CAST(json_extract(js, '$.source.ts_ms') AS BIGINT) * 1000) AS valid_from,
    TRY_CAST(json_extract(js, '$.after.id') AS BIGINT) AS id,
    json_extract_string(js, '$.after.name') AS name,
    TRY_CAST(json_extract(js, '$.after.age') AS INTEGER) AS age,
    TRY_CAST(json_extract(js, '$.after.is_cool') AS BOOLEAN) AS is_cool,
    TRY_CAST(json_extract(js, '$.after.db') AS DOUBLE) AS db,
    make_timestamp(TRY_CAST(json_extract(js, '$.after.updated_at') AS BIGINT) * 1000) AS updated_at
  FROM ({STUDENT_EVENTS_SQL}) WHERE op IN ('c', 'u', 'r', 'd')
), allrows AS (
  SELECT id AS k, -1 AS o, true AS opens, timezone('UTC', updated_at) AS valid_from, id, name, age, is_cool, db,
         timezone('UTC', updated_at) AS updated_at
  FROM student_snapshot
  UNION ALL SELECT * FROM ev
), v AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY k ORDER BY o) AS valid_to,
    CAST(sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY k ORDER BY o) AS BIGINT) AS version
  FROM allrows
)
SELECT id, version, name, age, is_cool, db, updated_at, valid_from, valid_to FROM v WHERE opens
"""

CDC_SNAPSHOT_UNION_SQL = f"""
SELECT id, CAST(NULL AS BIGINT) AS "offset", 'read' AS operation,
  to_json(struct_pack(id := id, name := name, age := age, is_cool := is_cool, db := db,
                      updated_at := epoch_ms(updated_at)))::VARCHAR AS data,
  'campus' AS database, 'student' AS "table"
FROM student_snapshot
UNION ALL
SELECT CAST(json_extract(decode(key), '$.id') AS BIGINT) AS id, "offset", operation,
  CASE WHEN op = 'd' THEN '{{}}' ELSE CAST(json_extract(js, '$.after') AS VARCHAR) END AS data,
  'campus' AS database, 'student' AS "table"
FROM ({STUDENT_EVENTS_SQL})
"""
