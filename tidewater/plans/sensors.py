"""Jobs over typed sensor readings (``readings``: seq, id, ts epoch ms, vc level).

Ids compare exactly (case, spaces, Unicode); a null id is a key of its own. ``seq`` is the
arrival order. Level sums are bigint and null when every level is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import struct_to_json as json_of
from tidewater.functions.time import (
    YEAR_1,
    YEAR_9999_END,
    epoch_ms_to_event_time,
    epoch_ms_to_second_time,
    processing_time,
    wall_clock_in_zone,
)
from tidewater.functions.util import floor_div
from tidewater.operators.changelog import retract_changelog
from tidewater.operators.frames import previous_row_frame
from tidewater.operators.lateness import arrival_watermark, drop_late_rows
from tidewater.operators.ordered import even_blocks, exclusive_prefix
from tidewater.operators.windows import group_sum, hop_sum, tumble_sum
from tidewater.plans.oracle import floor_div as sql_fdiv
from tidewater.plans.oracle import ts_from_ms, ts_from_s
from tidewater.sources.tables import read_table

READING_COLUMNS = ["seq", "id", "ts", "vc"]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with an event time: rows with null ``ts`` are left out; ``t`` is cut to seconds."""
    return readings(spark, data_dir).where(F.col("ts").isNotNull()).withColumn("t", epoch_ms_to_second_time("ts"))


def reading_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the time-based jobs leave out, with the reason: no time, or one that no timestamp can show."""
    reason = F.when(F.col("ts").isNull(), "no_time").when(epoch_ms_to_event_time("ts").isNull(), "time_out_of_range")
    return readings(spark, data_dir).withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")


READING_TIME_QUARANTINE_SQL = """
SELECT seq, id, ts, vc, CASE WHEN ts IS NULL THEN 'no_time' ELSE 'time_out_of_range' END AS reason
FROM readings WHERE ts IS NULL OR abs(CAST(ts AS HUGEINT)) > 9223372036854775
"""


# ---------------------------------------------------------------- keyed totals


def sensor_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total level per sensor over all readings (rows with null ts count too)."""
    return group_sum(readings(spark, data_dir), "id", "vc")


SENSOR_GROUP_SUM_SQL = "SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM readings GROUP BY id"


def sensor_filter_at_least(spark: SparkSession, data_dir: str, threshold: int = 110) -> DataFrame:
    """Readings whose level is at least ``threshold``; a null level never passes."""
    return readings(spark, data_dir).where(F.col("vc") >= threshold).select(*READING_COLUMNS)


SENSOR_FILTER_AT_LEAST_SQL = "SELECT seq, id, ts, vc FROM readings WHERE vc >= 110"


def values_filter_sql(spark: SparkSession, data_dir: str, sensor: str = "sensor_0000001") -> DataFrame:
    """Readings registered as a view and filtered in SQL to one sensor (exact id match)."""
    readings(spark, data_dir).createOrReplaceTempView("sensor_readings")
    return spark.sql(
        "SELECT seq, id, ts, vc FROM sensor_readings WHERE id = :sensor", args={"sensor": sensor}
    )


VALUES_FILTER_SQL_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 'sensor_0000001'"


def limit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` readings, unchanged (which ones is not fixed)."""
    return readings(spark, data_dir).select(*READING_COLUMNS).limit(n)


def rebalance_even(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Readings spread round-robin over ``partitions`` partitions, whatever the key skew."""
    return readings(spark, data_dir).select(*READING_COLUMNS).repartition(partitions)


REBALANCE_EVEN_SQL = "SELECT seq, id, ts, vc FROM readings"


# ---------------------------------------------------------------- time columns


def epoch_ms_to_second_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's epoch-ms ``ts`` as a timestamp cut to whole seconds."""
    return readings(spark, data_dir).select("seq", "ts", epoch_ms_to_second_time("ts").alias("t"))


EPOCH_MS_TO_SECOND_TIME_SQL = f"SELECT seq, ts, {ts_from_s(sql_fdiv('ts', 1000))} AS t FROM readings"


def epoch_ms_to_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with ``t``: the timestamp ``ts`` milliseconds after the epoch."""
    return readings(spark, data_dir).select(*READING_COLUMNS, epoch_ms_to_event_time("ts").alias("t"))


EPOCH_MS_TO_EVENT_TIME_SQL = f"SELECT seq, id, ts, vc, {ts_from_ms('ts')} AS t FROM readings"


def values_event_time_print(spark: SparkSession, data_dir: str, console: bool = True) -> DataFrame:
    """Readings with a millisecond event time and a 3 s watermark, printed unchanged."""
    out = (
        readings(spark, data_dir)
        .where(F.col("ts").isNotNull())
        .select(*READING_COLUMNS, epoch_ms_to_event_time("ts").alias("t"))
        .withWatermark("t", "3 seconds")
    )
    if console:
        out.show(20, truncate=False)
    return out


VALUES_EVENT_TIME_PRINT_SQL = f"SELECT seq, id, ts, vc, {ts_from_ms('ts')} AS t FROM readings WHERE ts IS NOT NULL"


def processing_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``pt``, the wall-clock time of processing (one value per batch)."""
    return readings(spark, data_dir).select(*READING_COLUMNS, processing_time().alias("pt"))


def values_processing_time_print(spark: SparkSession, data_dir: str, console: bool = True) -> DataFrame:
    """Readings printed with a processing-time column."""
    out = processing_time_column(spark, data_dir)
    if console:
        out.show(20, truncate=False)
    return out


def struct_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading serialized as JSON text ``{id, ts, vc}`` (null fields left out)."""
    return readings(spark, data_dir).select("seq", json_of("id", "ts", "vc").alias("ws"))


# ---------------------------------------------------------------- windows


def sensor_tumble_sum(spark: SparkSession, data_dir: str, size="1 minute") -> DataFrame:
    """Per sensor, level sums in epoch-aligned tumbling windows of ``size``; late rows count."""
    return tumble_sum(timed_readings(spark, data_dir), "id", "t", size)


def _tumble_sql(size_ms: int, time_filter: str = "ts IS NOT NULL") -> str:
    start = f"{sql_fdiv('ts', size_ms)} * {size_ms}"
    return (
        f"SELECT id, {ts_from_ms(start)} AS wStart, {ts_from_ms(start + f' + {size_ms}')} AS wEnd, "
        f"CAST(sum(vc) AS BIGINT) AS vc_sum FROM readings WHERE {time_filter} GROUP BY 1, 2, 3"
    )


SENSOR_TUMBLE_SUM_SQL = _tumble_sql(60_000)


def sensor_hop_sum(spark: SparkSession, data_dir: str, size="1 minute", slide="30 seconds") -> DataFrame:
    """Per sensor, level sums in windows ``[s, s + size)`` for every multiple ``s`` of ``slide``."""
    return hop_sum(timed_readings(spark, data_dir), "id", "t", size, slide)


def _hop_sql(table: str, size_ms: int, slide_ms: int) -> str:
    copies = size_ms // slide_ms
    last = f"{sql_fdiv('ts', slide_ms)} * {slide_ms}"
    return (
        f"SELECT id, {ts_from_ms('w')} AS wStart, {ts_from_ms(f'w + {size_ms}')} AS wEnd, "
        f"CAST(sum(vc) AS BIGINT) AS vc_sum FROM ("
        f"SELECT id, vc, {last} - k * {slide_ms} AS w FROM {table}, range({copies}) r(k) WHERE ts IS NOT NULL"
        f") GROUP BY 1, 2, 3"
    )


SENSOR_HOP_SUM_SQL = _hop_sql("readings", 60_000, 30_000)


def values_hop_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, level sums in 10 s windows sliding every 5 s (ms event time; late rows count)."""
    df = readings(spark, data_dir).where(F.col("ts").isNotNull()).withColumn("t", epoch_ms_to_event_time("ts"))
    return hop_sum(df.where(F.col("t").isNotNull()).withWatermark("t", "3 seconds"), "id", "t", "10 seconds", "5 seconds")


VALUES_HOP_SUM_SQL = _hop_sql("readings", 10_000, 5_000)


def values_tumble_late_rows(
    spark: SparkSession, data_dir: str, size_ms: int = 10_000, delay_ms: int = 3_000
) -> DataFrame:
    """Per sensor, 10 s tumbling sums in arrival order, without rows whose window had closed.

    The watermark before a row is the largest earlier event time minus the delay; a row whose
    window ends at or before it is dropped and counted nowhere.
    """
    df = readings(spark, data_dir).where(epoch_ms_to_event_time("ts").isNotNull())
    marked = arrival_watermark(df, arrival="seq", t_ms="ts", delay_ms=delay_ms)
    kept = drop_late_rows(marked, "ts", size_ms, "watermark_ms").withColumn("t", epoch_ms_to_event_time("ts"))
    return tumble_sum(kept, "id", "t", f"{size_ms // 1000} seconds")


VALUES_TUMBLE_LATE_ROWS_SQL = f"""
WITH r AS (
  SELECT id, ts, vc, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM readings WHERE ts IS NOT NULL
), k AS (
  SELECT * FROM r WHERE wm IS NULL OR {sql_fdiv('ts', 10000)} * 10000 + 10000 > wm
)
SELECT id, {ts_from_ms(sql_fdiv('ts', 10000) + ' * 10000')} AS wStart,
       {ts_from_ms(sql_fdiv('ts', 10000) + ' * 10000 + 10000')} AS wEnd,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM k GROUP BY 1, 2, 3
"""


def watermark_delay(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """For readings in arrival order, the watermark before each row and whether the row is late."""
    df = readings(spark, data_dir).where(epoch_ms_to_event_time("ts").isNotNull())
    marked = arrival_watermark(df, arrival="seq", t_ms="ts", delay_ms=delay_ms)
    return marked.select(
        "seq",
        epoch_ms_to_event_time("ts").alias("t"),
        epoch_ms_to_event_time("watermark_ms").alias("watermark"),
        F.coalesce(F.col("ts") <= F.col("watermark_ms"), F.lit(False)).alias("late"),
    )


WATERMARK_DELAY_SQL = f"""
WITH r AS (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM readings WHERE ts IS NOT NULL
)
SELECT seq, {ts_from_ms('ts')} AS t, {ts_from_ms('wm')} AS watermark, coalesce(ts <= wm, false) AS late FROM r
"""


# ---------------------------------------------------------------- row frame


def sensor_row_frame(spark: SparkSession, data_dir: str, block_seconds: int | None = None) -> DataFrame:
    """Per reading, count and sum of levels over it and its sensor's previous reading by (t, seq)."""
    df = readings(spark, data_dir).where(F.col("ts").isNotNull()).withColumn("t_s", floor_div("ts", 1000))
    framed = previous_row_frame(df, "id", ["t_s", "seq"], "t_s", "vc", block_seconds)
    return framed.select("seq", "id", "vc", "cnt", "vc_sum")


SENSOR_ROW_FRAME_SQL = f"""
SELECT seq, id, vc,
  count(vc) OVER w AS cnt,
  CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM readings WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY {sql_fdiv('ts', 1000)}, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
"""


# ---------------------------------------------------------------- changelogs


def sensor_sum_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the running level sum in arrival order as retractions and additions."""
    changes = retract_changelog(readings(spark, data_dir), ["id"], "seq", "vc")
    return changes.select("id", "seq", "n", "is_add", "vc_sum")


def _changelog_sql(where: str) -> str:
    return f"""
WITH r AS (
  SELECT id, seq,
    CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS s,
    CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS p,
    row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM readings WHERE {where}
)
SELECT id, seq, 1 AS n, true AS is_add, s AS vc_sum FROM r WHERE rn = 1
UNION ALL SELECT id, seq, 1, false, p FROM r WHERE rn > 1 AND s IS DISTINCT FROM p
UNION ALL SELECT id, seq, 2, true, s FROM r WHERE rn > 1 AND s IS DISTINCT FROM p
"""


SENSOR_SUM_CHANGELOG_SQL = _changelog_sql("true")


def values_group_sum_changelog(spark: SparkSession, data_dir: str, sensor: str = "sensor_0000001") -> DataFrame:
    """Running level sum of one sensor as a changelog of retractions and additions."""
    one = readings(spark, data_dir).where(F.col("id") == sensor)
    changes = retract_changelog(one, ["id"], "seq", "vc")
    return changes.select("seq", "n", "id", "is_add", "vc_sum")


VALUES_GROUP_SUM_CHANGELOG_SQL = (
    "SELECT seq, CAST(n AS INTEGER) AS n, id, is_add, vc_sum FROM ("
    + _changelog_sql("id = 'sensor_0000001'")
    + ")"
)


# ---------------------------------------------------------------- data quality

# Level values that are not measurements: the device error code and the int maximum.
DEVICE_ERROR_LEVEL = -1
SATURATED_LEVEL = 2147483647


def sensor_device_errors(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Per sensor and hourly window: readings, device errors (-1), saturated levels and missing levels.

    Windows with at least one reading are reported; rows without a time are left out. Counts
    are partial aggregates, so a hot sensor costs one row per task and window.
    """
    df = timed_readings(spark, data_dir)
    w = F.window("t", size)
    return (
        df.groupBy(F.col("id"), w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("vc") == DEVICE_ERROR_LEVEL, 1)).alias("device_errors"),
            F.count(F.when(F.col("vc") == SATURATED_LEVEL, 1)).alias("saturated"),
            F.count(F.when(F.col("vc").isNull(), 1)).alias("missing"),
        )
        .select("id", F.col("w.start").alias("wStart"), F.col("w.end").alias("wEnd"), "n", "device_errors", "saturated", "missing")
    )


SENSOR_DEVICE_ERRORS_SQL = f"""
SELECT id, {ts_from_ms(sql_fdiv('ts', 3600000) + ' * 3600000')} AS wStart,
       {ts_from_ms(sql_fdiv('ts', 3600000) + ' * 3600000 + 3600000')} AS wEnd,
       count(*) AS n, count(*) FILTER (WHERE vc = -1) AS device_errors,
       count(*) FILTER (WHERE vc = 2147483647) AS saturated, count(*) FILTER (WHERE vc IS NULL) AS missing
FROM readings WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def sensor_lateness_profile(spark: SparkSession, data_dir: str, delays_ms: tuple[int, ...] = (3_000, 5_000, 30_000)) -> DataFrame:
    """Per sensor and UTC day: readings, and how many a watermark of each delay would call late.

    A reading is late under delay ``d`` when its time is at or before the largest time of the
    readings that arrived before it minus ``d``. The running maximum is computed once (block
    split, see ``arrival_watermark``) and serves every delay; columns ``late_<d>ms``.
    """
    df = readings(spark, data_dir).where(epoch_ms_to_event_time("ts").isNotNull())
    marked = arrival_watermark(df, arrival="seq", t_ms="ts", delay_ms=0, name="max_before_ms")
    day = F.to_date(wall_clock_in_zone(epoch_ms_to_event_time("ts"), "UTC"))
    counts = [
        F.count(F.when(F.col("ts") <= F.col("max_before_ms") - F.lit(d), 1)).alias(f"late_{d}ms") for d in delays_ms
    ]
    return marked.groupBy("id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"), *counts)


SENSOR_LATENESS_PROFILE_SQL = """
WITH r AS (
  SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings WHERE ts IS NOT NULL
)
SELECT id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE ts <= m - 3000) AS late_3000ms,
       count(*) FILTER (WHERE ts <= m - 5000) AS late_5000ms,
       count(*) FILTER (WHERE ts <= m - 30000) AS late_30000ms
FROM r GROUP BY 1, 2
"""


def sensor_high_water(spark: SparkSession, data_dir: str, alarm: int = 110) -> DataFrame:
    """Per sensor, spans of readings at or above the ``alarm`` level: start, end, peak and number of readings.

    A span ends with the sensor's next reading, which is below the level; the end is null while there is
    none. Readings without a sensor, a shown time or a measured level are left out. The low readings before
    each reading number the spans, counted in blocks for a sensor with very many readings.
    """
    measured = F.col("id").isNotNull() & ~F.col("vc").isin(DEVICE_ERROR_LEVEL, SATURATED_LEVEL)
    shown = floor_div("ts", 1000).between(YEAR_1, YEAR_9999_END)
    high = F.col("vc") >= alarm
    rows = readings(spark, data_dir).where(measured & shown).withColumn("low", F.when(~high, 1))
    counts = {"span": ("low", "count"), "place": ("vc", "count")}
    spans = exclusive_prefix(rows, ["id"], ["ts", "seq"], even_blocks(rows, ["id"], ["ts", "seq"]), counts)
    found = spans.groupBy("id", "span").agg(
        # plain numbers are summed up in a hash table, a struct would need a second sort
        F.min_by("seq", F.when(high, F.col("place"))).alias("first_seq"),
        F.min(F.when(high, F.col("ts"))).alias("start"),
        F.max(F.when(~high, F.col("ts"))).alias("end"),
        F.max(F.when(high, F.col("vc"))).alias("peak"),
        F.count_if(high).alias("readings"),
    )
    return found.where("readings > 0").select(
        "id",
        "first_seq",
        epoch_ms_to_event_time("start").alias("start_time"),
        epoch_ms_to_event_time("end").alias("end_time"),
        "peak",
        "readings",
    )


SENSOR_HIGH_WATER_SQL = f"""
WITH r AS (
  SELECT *, vc >= 110 AS high FROM readings
  WHERE id IS NOT NULL AND vc NOT IN (-1, 2147483647) AND ts BETWEEN {YEAR_1}000 AND {YEAR_9999_END}999
),
n AS (
  SELECT *, lead(ts) OVER w AS next_ts,
         row_number() OVER w - row_number() OVER (PARTITION BY id, high ORDER BY ts, seq) AS run
  FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
)
SELECT id, arg_min(seq, (ts, seq)) AS first_seq, {ts_from_ms('min(ts)')} AS start_time,
       {ts_from_ms('arg_max(struct_pack(v := next_ts), (ts, seq)).v')} AS end_time, max(vc) AS peak, count(*) AS readings
FROM n WHERE high GROUP BY id, run
"""
