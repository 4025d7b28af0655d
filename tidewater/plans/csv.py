"""Jobs over headerless sensor CSV files, held as lines (``sensor_lines``: file, line_no, line).

Each job parses the lines with :func:`tidewater.sources.csv_lines.parse_sensor_lines`, sets
rejected lines aside (a quarantine folder under the shared checkpoint folder, or a given
path) and works on the typed
table ``file, line_no, id, ts, vc`` with the computed event time ``t`` (ts cut to seconds).
On batch input the watermarks are declarations only: the whole input counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import processing_time
from tidewater.functions.util import floor_div
from tidewater.operators.changelog import append_changelog
from tidewater.operators.frames import previous_row_frame
from tidewater.operators.windows import hop_sum, tumble_sum
from tidewater.plans.oracle import floor_div as sql_fdiv
from tidewater.session import new_job_dir
from tidewater.plans.oracle import ts_from_ms, ts_from_s
from tidewater.sources.csv_lines import parse_sensor_lines, with_second_time
from tidewater.sources.tables import read_table


def sensor_file_table(
    spark: SparkSession,
    data_dir: str,
    watermark: str | None = None,
    quarantine: str | None = "auto",
    view: str | None = "sensor_file_table",
) -> DataFrame:
    """Typed sensor table over the CSV lines, with computed ``t`` and an optional watermark.

    Rejected lines (file, line_no, line and reason) are appended to ``quarantine``: by default
    a fresh folder under the shared checkpoint folder, a given path, or nowhere with ``None``.
    The table is also registered as the temporary view ``view``.
    """
    valid, rejected = parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))
    if quarantine == "auto":
        quarantine = f"{new_job_dir(spark, 'sensor_line_quarantine')}/rejected"
    if quarantine:
        rejected.write.mode("append").parquet(quarantine)
    table = with_second_time(valid.select("file", "line_no", "id", "ts", "vc"))
    if watermark:
        table = table.withWatermark("t", watermark)
    if view:
        table.createOrReplaceTempView(view)
    return table


def csv_tumble_minute_sum(spark: SparkSession, data_dir: str, quarantine: str | None = "auto") -> DataFrame:
    """Per sensor, level sums in one-minute tumbling windows over the valid CSV lines."""
    table = sensor_file_table(spark, data_dir, watermark="5 seconds", quarantine=quarantine)
    return tumble_sum(table.where(F.col("t").isNotNull()), "id", "t", "1 minute")


def csv_hop_minute_sum(spark: SparkSession, data_dir: str, quarantine: str | None = "auto") -> DataFrame:
    """Per sensor, level sums in one-minute windows starting every 30 s over the valid CSV lines."""
    table = sensor_file_table(spark, data_dir, watermark="5 seconds", quarantine=quarantine)
    return hop_sum(table.where(F.col("t").isNotNull()), "id", "t", "1 minute", "30 seconds")


def csv_row_frame_sum(
    spark: SparkSession, data_dir: str, quarantine: str | None = "auto", block_seconds: int | None = None
) -> DataFrame:
    """Per valid line, count and sum of levels over it and the sensor's previous line by (t, file, line_no)."""
    table = sensor_file_table(spark, data_dir, watermark="30 seconds", quarantine=quarantine)
    df = table.withColumn("t_s", floor_div("ts", 1000))
    framed = previous_row_frame(df, "id", ["t_s", "file", "line_no"], "t_s", "vc", block_seconds)
    return framed.select("file", "line_no", "id", "vc", "cnt", "vc_sum")


def csv_event_time_table(spark: SparkSession, data_dir: str, quarantine: str | None = "auto") -> DataFrame:
    """The typed CSV table with its computed event time ``t``; nothing aggregated or dropped."""
    return sensor_file_table(spark, data_dir, watermark="5 seconds", quarantine=quarantine).select(
        "file", "line_no", "id", "ts", "vc", "t"
    )


def csv_processing_time_table(spark: SparkSession, data_dir: str, quarantine: str | None = "auto") -> DataFrame:
    """The typed CSV table with ``pt``, the processing time of the batch."""
    table = sensor_file_table(spark, data_dir, quarantine=quarantine)
    return table.select("file", "line_no", "id", "ts", "vc", processing_time().alias("pt"))


def csv_table_source_changelog(spark: SparkSession, data_dir: str, quarantine: str | None = "auto") -> DataFrame:
    """The typed CSV table (declared schema id string, ts bigint, vc int) as an additions-only changelog."""
    table = sensor_file_table(spark, data_dir, quarantine=quarantine)
    return append_changelog(table.select("id", "ts", "vc", "file", "line_no")).select(
        "file", "line_no", "is_add", "id", "ts", "vc"
    )


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected CSV lines with ``file, line_no, line`` and the ``reason``: ``field_count``, ``bad_ts`` or ``bad_vc``.

    Blank lines are skipped, not rejected. This is the table the CSV jobs set aside.
    """
    _, rejected = parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))
    return rejected.select("file", "line_no", "line", "reason")


# DuckDB statement of the line rules: the typed table of valid lines.
SENSOR_LINES_VALID_SQL = r"""
WITH l AS (
  SELECT file, line_no, regexp_replace(line, '\r$', '') AS body FROM sensor_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\r\f\v]*')
), p AS (
  SELECT file, line_no, string_split(body, ',') AS parts FROM l
), v AS (
  SELECT file, line_no, len(parts) AS nf, parts[1] AS id_raw, parts[2] AS ts_raw, parts[3] AS vc_raw FROM p
), typed AS (
  SELECT file, line_no, nf, vc_raw,
    CASE WHEN length(id_raw) >= 2 AND starts_with(id_raw, '"') AND ends_with(id_raw, '"')
         THEN substr(id_raw, 2, length(id_raw) - 2) ELSE id_raw END AS id0,
    CASE WHEN regexp_full_match(ts_raw, '[+-]?[0-9]+') THEN TRY_CAST(ts_raw AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(vc_raw, '[+-]?[0-9]+') THEN TRY_CAST(vc_raw AS INTEGER) END AS vc
  FROM v
)
SELECT file, line_no, nullif(id0, '') AS id, ts, vc FROM typed
WHERE nf = 3 AND ts IS NOT NULL AND (vc_raw = '' OR vc IS NOT NULL)
"""

CSV_EVENT_TIME_TABLE_SQL = (
    f"SELECT file, line_no, id, ts, vc, {ts_from_s(sql_fdiv('ts', 1000))} AS t FROM ({SENSOR_LINES_VALID_SQL})"
)

CSV_TABLE_SOURCE_CHANGELOG_SQL = f"SELECT file, line_no, true AS is_add, id, ts, vc FROM ({SENSOR_LINES_VALID_SQL})"


def _csv_window_sql(size_ms: int, slide_ms: int) -> str:
    copies = size_ms // slide_ms
    last = f"{sql_fdiv('ts', slide_ms)} * {slide_ms}"
    return (
        f"SELECT id, {ts_from_ms('w')} AS wStart, {ts_from_ms(f'w + {size_ms}')} AS wEnd, "
        f"CAST(sum(vc) AS BIGINT) AS vc_sum FROM ("
        f"SELECT id, vc, {last} - k * {slide_ms} AS w FROM ({SENSOR_LINES_VALID_SQL}) s, range({copies}) r(k)"
        f") GROUP BY 1, 2, 3"
    )


CSV_TUMBLE_MINUTE_SUM_SQL = _csv_window_sql(60_000, 60_000)
CSV_HOP_MINUTE_SUM_SQL = _csv_window_sql(60_000, 30_000)

CSV_ROW_FRAME_SUM_SQL = f"""
SELECT file, line_no, id, vc, count(vc) OVER w AS cnt, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM ({SENSOR_LINES_VALID_SQL}) s
WINDOW w AS (PARTITION BY id ORDER BY {sql_fdiv('ts', 1000)}, file, line_no ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""

CSV_LINE_QUARANTINE_SQL = r"""
WITH l AS (
  SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS body FROM sensor_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\r\f\v]*')
), v AS (
  SELECT file, line_no, line, len(string_split(body, ',')) AS nf, string_split(body, ',') AS parts FROM l
), typed AS (
  SELECT file, line_no, line, nf, parts[3] AS vc_raw,
    CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS vc
  FROM v
)
SELECT file, line_no, line,
  CASE WHEN nf <> 3 THEN 'field_count' WHEN ts IS NULL THEN 'bad_ts' ELSE 'bad_vc' END AS reason
FROM typed WHERE nf <> 3 OR ts IS NULL OR (vc_raw <> '' AND vc IS NULL)
"""
