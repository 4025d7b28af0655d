"""Incremental streaming jobs.

Each ``run_*`` job reads a landing folder (or a broker topic frame) as a stream, writes its
result to a sink with a checkpoint (``files_per_batch`` bounds the landed files of a micro-batch,
``dedup_within`` how long a message is remembered so that a redelivery counts for nothing; a later
redelivery is a new message), and processes what is available, by default once
(``interval=None``: an available-now trigger, as a scheduled job would) or continuously with
a processing-time trigger. Rerunning a job on the same checkpoint resumes from its stored
offsets and state: nothing is lost or repeated in its file sinks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.functions.time import epoch_ms_to_event_time, epoch_ms_to_second_time, representable_seconds
from tidewater.functions.util import floor_div
from tidewater.operators.cdc import flatten, last_changes
from tidewater.operators.patterns import FAIL, SUCCESS, login_events
from tidewater.operators.windows import tumble_sum
from tidewater.plans.names import person_records, student_records, with_bucket, with_hour_label
from tidewater.plans.topics import (
    SENSOR_TOPIC,
    relay_rows,
    relayed_once,
    sensor_rows_by_event_day,
    source_key,
    tag_with_partition,
    text_records,
)
from tidewater.sources.csv_lines import read_sensor_files, with_second_time
from tidewater.sources.tables import stream_table
from tidewater.sources.topics import TOPIC_SCHEMA, decode_sensor_json, drop_redeliveries, read_topic
from tidewater.streaming.runner import run_available
from tidewater.streaming.sinks import file_sink, table_sink, topic_sink, update_log_sink
from tidewater.streaming.stateful import alerts_stream, changelog_stream, pairs_stream, row_frame_stream
from tidewater.streaming.versions import MergedTable
from tidewater.streaming.windows import group_sum_stream, hop_sum_stream, tumble_sum_stream

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
    ]
)

LOGINS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("userId", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("eventTime", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Broker:
    """A message broker to read topics from or publish to, instead of a landing folder."""

    bootstrap_servers: str
    topics: tuple[str, ...]
    starting_offsets: str | dict = "earliest"


def _start(writer: DataStreamWriter, interval: str | None) -> StreamingQuery | None:
    if interval is None:
        run_available(writer)
        return None
    return writer.trigger(processingTime=interval).start()


@contextmanager
def _large_batches(spark: SparkSession, rows: int = 1 << 19) -> Iterator[None]:
    """Queries started meanwhile hand more rows at once to Python.

    Spark sends a group's whole state along with each batch of its rows, so the state of a very busy
    sensor would be sent hundreds of times.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _landed(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    return stream_table(spark, landing, schema, files_per_batch)


# ---------------------------------------------------------------- readings


def timed_reading_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Readings landed as Parquet, rows with null ts left out, ``t`` cut to seconds."""
    s = _landed(spark, landing, READINGS_SCHEMA, files_per_batch)
    timed = s.where(F.col("ts").isNotNull()).withColumn("t", epoch_ms_to_second_time("ts"))
    return timed.where(F.col("t").isNotNull())


def run_sensor_windows(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    size: str = "1 minute",
    slide: str | None = None,
    delay: str = "5 seconds",
    with_count: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """Per-sensor window sums (tumbling, or sliding with ``slide``) in append mode.

    Each window is written once, when the watermark (``delay`` behind the largest event
    time seen) passes its end; rows of closed windows are dropped.
    """
    s = timed_reading_stream(spark, landing, files_per_batch)
    if slide:
        out = hop_sum_stream(s, "id", "t", size, slide, delay)
    else:
        out = tumble_sum_stream(s, "id", "t", size, delay, with_count=with_count)
    return _start(file_sink(out, sink, checkpoint, partition_by=()), interval)


def run_sensor_totals(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """Per-sensor totals in update mode; every micro-batch's new totals go to an update log."""
    s = _landed(spark, landing, READINGS_SCHEMA, files_per_batch)
    return _start(update_log_sink(group_sum_stream(s, "id"), log, checkpoint), interval)


def run_sensor_changelog(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """Per-sensor running-sum changelog of retractions and additions, from per-key state."""
    s = _landed(spark, landing, READINGS_SCHEMA, files_per_batch)
    out = changelog_stream(s, "id", "seq", "vc").select("id", "seq", "n", "is_add", "vc_sum")
    return _start(file_sink(out, sink, checkpoint, partition_by=()), interval)


def run_sensor_row_frame(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    delay: str = "30 seconds",
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """Count and sum over each reading and its sensor's previous one, released in event-time order."""
    s = timed_reading_stream(spark, landing, files_per_batch).withColumn("t_ms", floor_div("ts", 1000) * 1000)
    out = row_frame_stream(s, "id", "t", "t_ms", "seq", "vc", delay).select("seq", "id", "vc", "cnt", "vc_sum")
    with _large_batches(spark):
        return _start(file_sink(out, sink, checkpoint, partition_by=()), interval)


def run_csv_windows(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    size: str = "1 minute",
    slide: str | None = None,
    delay: str = "5 seconds",
    quarantine: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """Per-sensor window sums over headerless CSV files ``id,ts,vc`` as they land.

    ``t`` is ``ts`` cut to seconds. With a ``quarantine`` path, rejected lines are written there
    with a reason by a second query with its own checkpoint. With an ``interval``, the running
    queries are returned: that of the sums, then that of the quarantine.
    """
    valid, rejected = read_sensor_files(spark, landing, streaming=True, files_per_batch=files_per_batch)
    timed = with_second_time(valid).where(F.col("t").isNotNull())
    out = hop_sum_stream(timed, "id", "t", size, slide, delay) if slide else tumble_sum_stream(timed, "id", "t", size, delay)
    queries = [_start(file_sink(out, sink, checkpoint, partition_by=()), interval)]
    if quarantine:
        queries.append(_start(file_sink(rejected, quarantine, checkpoint + "_quarantine", partition_by=()), interval))
    return queries if interval else None


# ---------------------------------------------------------------- logins


def login_event_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Login events landed as Parquet: a user, an integer time ``t`` and its timestamp ``et``."""
    s = login_events(_landed(spark, landing, LOGINS_SCHEMA, files_per_batch))
    return (
        s.where(representable_seconds("t"))  # a watermark needs timestamps
        .withColumn("et", F.timestamp_seconds("t"))
        .withColumn("is_fail", F.coalesce(F.col("flag") == FAIL, F.lit(False)))
        .withColumn("is_success", F.coalesce(F.col("flag") == SUCCESS, F.lit(False)))
    )


def run_login_pairs(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    within: int = 5,
    delay: str = "5 seconds",
    interval: str | None = None,
    files_per_batch: int | None = None,
    block_seconds: int = 86400,
    key_groups: int = 32,
):
    """First events of consecutive failed-login pairs, from reorder buffers per user and day.

    A day's users are worked on in ``key_groups`` groups, so at most that many tasks share them: set it to
    the cluster's cores. It must stay the same for a checkpoint.
    """
    s = login_event_stream(spark, landing, files_per_batch)
    out = pairs_stream(
        s, "userId", "et", "t", "seq", "is_fail", "is_fail", within, ["seq", "userId", "ip", "flag", "eventTime"], delay,
        block_seconds, key_groups,
    )
    return _start(file_sink(out, sink, checkpoint, partition_by=()), interval)


def run_login_alerts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    failures: int = 3,
    within: int = 5,
    delay: str = "5 seconds",
    interval: str | None = None,
    files_per_batch: int | None = None,
    block_seconds: int = 86400,
    key_groups: int = 32,
):
    """Repeated-failure alerts from event-time timers per user and day (``key_groups``: see :func:`run_login_pairs`)."""
    s = login_event_stream(spark, landing, files_per_batch)
    out = alerts_stream(s, "userId", "et", "t", "is_fail", "is_success", failures, within, delay, block_seconds, key_groups)
    return _start(file_sink(out, sink, checkpoint, partition_by=()), interval)


# ---------------------------------------------------------------- topics


def topic_stream(spark: SparkSession, landing: "str | Broker", files_per_batch: int | None = None) -> DataFrame:
    """A topic frame from a broker, or landed as Parquet with the columns a broker delivers."""
    if isinstance(landing, Broker):
        return read_topic(
            spark,
            list(landing.topics),
            bootstrap_servers=landing.bootstrap_servers,
            streaming=True,
            starting_offsets=landing.starting_offsets,
        )
    return _landed(spark, landing, TOPIC_SCHEMA, files_per_batch)


def _publish(msgs: DataFrame, topic: str, sink: "str | Broker", checkpoint: str) -> DataStreamWriter:
    if isinstance(sink, Broker):
        return topic_sink(msgs, sink.topics[0], checkpoint, bootstrap_servers=sink.bootstrap_servers)
    return topic_sink(msgs, topic, checkpoint, path=sink)


def run_quarantine(
    spark: SparkSession,
    landing: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """Malformed sensor messages with a reason, as a table of their own."""
    _, rejected = decode_sensor_json(topic_stream(spark, landing, files_per_batch))
    out = rejected.select("topic", "partition", "offset", "value", "reason")
    return _start(file_sink(out, quarantine, checkpoint, partition_by=()), interval)


def run_topic_window_sums(
    spark: SparkSession,
    landing: str,
    sink_topic: str,
    checkpoint: str,
    delay: str = "5 seconds",
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """One-minute sums per sensor from the sensor topic, written as JSON messages to another topic.

    The message value is ``{id, wStart, wEnd, vc_sum}`` with the window bounds in epoch ms.
    One event-time watermark bounds both the redelivery state and the windows.
    """
    valid, _ = decode_sensor_json(topic_stream(spark, landing, files_per_batch).where(F.col("topic") == "sensor"))
    timed = valid.withColumn("t", epoch_ms_to_event_time("ts")).withWatermark("t", delay)
    distinct = drop_redeliveries(timed, watermarked=True)
    sums = tumble_sum(distinct, "id", "t", "1 minute")
    msgs = sums.select(
        F.col("id").cast("binary").alias("key"),
        F.to_json(
            F.struct(
                "id",
                F.unix_millis("wStart").alias("wStart"),
                F.unix_millis("wEnd").alias("wEnd"),
                "vc_sum",
            )
        ).alias("value"),
    )
    return _start(_publish(msgs, "sensor_minute_sums", sink_topic, checkpoint), interval)


def run_filtered_relay(
    spark: SparkSession,
    landing: str,
    sink_topic: str,
    checkpoint: str,
    sensor: str = "sensor_0000001",
    dedup_within: str = "1 day",
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """Continuous SQL insert of one sensor's messages into another topic as JSON.

    The source is declared as a view and filtered in SQL; each sink message carries the
    source partition and offset, so the relay can be traced and deduplicated downstream.
    """
    rows = relay_rows(topic_stream(spark, landing, files_per_batch), sensor, within=dedup_within)
    msgs = rows.select(
        source_key(F.lit(SENSOR_TOPIC), "src_partition", "src_offset").alias("key"),
        F.to_json(F.struct("src_partition", "src_offset", "id", "ts", "vc")).alias("value"),
    )
    return _start(_publish(msgs, "sensor_relay", sink_topic, checkpoint), interval)


def run_partition_tag_relay(
    spark: SparkSession,
    landing: str,
    sink_topic: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    dedup_within: str | None = "1 day",
):
    """Relay text messages with each value tagged by its source partition."""
    rows = tag_with_partition(topic_stream(spark, landing, files_per_batch), dedup_within)
    msgs = rows.select(
        source_key("src_topic", "src_partition", "src_offset").alias("key"),
        F.col("value"),
        "src_partition",
        "src_offset",
    )
    return _start(_publish(msgs, "names_tagged", sink_topic, checkpoint), interval)


def run_relayed_reader(
    spark: SparkSession,
    landing: "str | Broker",
    sink: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    dedup_within: str | None = None,
):
    """Consume a relay's topic so that each source message counts once, even if it was written again."""
    rows = relayed_once(topic_stream(spark, landing, files_per_batch), dedup_within)
    return _start(file_sink(rows, sink, checkpoint, partition_by=()), interval)


def _state_table(spark: SparkSession, snapshot: DataFrame, path: str, key: str) -> MergedTable:
    place = T.StructType([T.StructField(n, T.LongType()) for n in ("p", "o")])
    change = T.StructType([T.StructField("deleted", T.BooleanType()), T.StructField("row", snapshot.schema)])
    fields = [T.StructField(key, snapshot.schema[key].dataType), T.StructField("place", place), T.StructField("change", change)]
    return MergedTable(spark, path, T.StructType(fields), key, "place")


def run_table_changes(
    spark: SparkSession,
    landing: "str | Broker",
    snapshot: DataFrame,
    topic: str,
    table: str,
    checkpoint: str,
    key: str = "id",
    interval: str | None = None,
    files_per_batch: int | None = None,
):
    """Keep a stored copy of a database table up to date from its change events.

    The copy in folder ``table`` starts as ``snapshot``. Each micro-batch merges its last change of
    every row into it; :func:`read_table_state` reads it. A deleted row stays as a mark with its
    place in the topic, so that an event that comes again, however late, changes nothing.
    """
    state = _state_table(spark, snapshot, table, key)
    if not state.exists:
        started = F.struct(F.lit(-1).cast("bigint").alias("p"), F.lit(-1).cast("bigint").alias("o"))
        state.merge(snapshot.select(key, started.alias("place"), F.struct(F.lit(False).alias("deleted"), F.struct("*").alias("row")).alias("change")))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        state.merge(last_changes(snapshot, batch, topic, key))

    stream = topic_stream(spark, landing, files_per_batch)
    return _start(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), interval)


def read_table_state(spark: SparkSession, snapshot: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Contents of the copy that :func:`run_table_changes` keeps, as of its last micro-batch."""
    rows = _state_table(spark, snapshot, table, key).read()
    return rows.where(~F.col("change.deleted")).select("change.row.*")


def run_event_day_table(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    dedup_within: str | None = "1 day",
    files_per_day: int = 4,
):
    """Valid sensor messages landed in a table partitioned by event date ``dt``.

    A micro-batch writes up to ``files_per_day`` files for each day it touches.
    """
    rows = sensor_rows_by_event_day(drop_redeliveries(topic_stream(spark, landing, files_per_batch), dedup_within))
    rows = rows.repartition("dt", F.pmod(F.xxhash64("partition", "offset"), F.lit(files_per_day)))
    return _start(file_sink(rows, table_path, checkpoint, partition_by=("dt",)), interval)


def run_text_consumer(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    dedup_within: str | None = "1 day",
):
    """Consume a text topic: distinct messages as ``topic, partition, offset, value`` text."""
    rows = text_records(topic_stream(spark, landing, files_per_batch), dedup_within)
    return _start(file_sink(rows, sink, checkpoint, partition_by=()), interval)


def run_cdc_flatten(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    databases=("campus",),
    tables=("campus.student",),
    interval: str | None = None,
    files_per_batch: int | None = None, dedup_within: str | None = "1 day",
):
    """Reshape change events to flat records and publish one per event."""
    rows = flatten(topic_stream(spark, landing, files_per_batch), list(databases), list(tables), dedup_within)
    return _start(file_sink(rows, sink, checkpoint, partition_by=()), interval)


# ---------------------------------------------------------------- names


def run_person_tables(
    spark: SparkSession,
    landing: str,
    tables: list[str],
    checkpoints: list[str],
    clock=None,
    sensor=("sensor_1", 4000, 40),
    interval: str | None = None,
    files_per_batch: int | None = None, dedup_within: str | None = "1 day",
):
    """Stream person records into partitioned catalog tables, one query and checkpoint per table.

    ``dt`` is the processing clock (``clock``, current time by default) as ``yyyy/MM/dd-HH``.
    """
    queries = []
    for table, checkpoint in zip(tables, checkpoints):
        people = person_records(topic_stream(spark, landing, files_per_batch), sensor=sensor, dedup_within=dedup_within)
        rows = with_hour_label(people, clock).select("name", "age", "ws", "dt")
        queries.append(_start(table_sink(rows, table, checkpoint).writer(), interval))
        spark.catalog.refreshTable(table)
    return queries


def run_bucketed_files(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    record: str = "student",
    clock=None,
    zone: str = "Asia/Shanghai",
    pattern: str = "yyyy-MM-dd_HH_mm",
    sensor=("sensor_01", 100, 10),
    hive_table: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None, dedup_within: str | None = "1 day",
):
    """Stream records into ``dt=<clock in zone>`` bucket directories of Parquet, ORC or Avro files.

    ``record`` is ``student`` (one default student per message) or ``person``. Files are
    committed at each trigger. ``fmt="avro"`` needs Spark's Avro module. Where that is missing, a
    session with Hive support can write Avro files through ``hive_table``, a table that is created
    over ``sink`` and partitioned by ``dt`` and micro-batch, so that a replayed batch overwrites
    its own files: ``dt=<bucket>/batch_id=<n>/``.
    """
    frame = topic_stream(spark, landing, files_per_batch)
    if record == "person":
        rows = person_records(frame, sensor=sensor, dedup_within=dedup_within).select("name", "age", "ws")
    else:
        rows = student_records(frame, dedup_within).select("name", "age", "is_cool", "db")
    rows = with_bucket(rows, clock, zone, pattern)
    if hive_table:
        return _start(_hive_writer(spark, rows, sink, checkpoint, hive_table), interval)
    return _start(file_sink(rows, sink, checkpoint, fmt=fmt, partition_by=("dt",)), interval)


def _hive_writer(spark: SparkSession, rows: DataFrame, sink: str, checkpoint: str, table: str) -> DataStreamWriter:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "dt")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) PARTITIONED BY (dt STRING, batch_id BIGINT) "
        f"STORED AS AVRO LOCATION '{sink}'"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # each micro-batch owns its (dt, batch_id) partitions: a replay overwrites, never adds
        spark.conf.set("hive.exec.dynamic.partition.mode", "nonstrict")
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.insertInto(table, overwrite=True)

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def run_name_files(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    clock=None,
    interval: str | None = None,
    files_per_batch: int | None = None,
    dedup_within: str | None = "1 day",
):
    """Distinct text messages as ``topic, partition, offset, name`` files under ``dt=`` buckets."""
    frame = drop_redeliveries(topic_stream(spark, landing, files_per_batch).where(F.col("value").isNotNull()), dedup_within)
    rows = frame.select("topic", "partition", "offset", F.col("value").cast("string").alias("name"))
    rows = with_bucket(rows, clock, "Asia/Shanghai", "yyyy-MM-dd_HH")
    return _start(file_sink(rows, sink, checkpoint, partition_by=("dt",)), interval)
