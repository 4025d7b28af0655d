"""Streaming sinks: bucketed files, catalog tables, topics and update logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = ("dt",),
    output_mode: str = "append",
) -> DataStreamWriter:
    """Files under ``path`` (``dt=...`` directories by default), committed once per trigger.

    Each micro-batch's files become visible only when the batch is recorded in the sink's
    metadata log, so readers of ``path`` never see partial output and a replayed batch adds
    nothing. The trigger interval is the roll and commit interval.
    """
    writer = (
        df.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def read_file_sink(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Committed rows of a file sink (its metadata log decides which files count).

    Pass ``schema`` to keep partition values such as ``dt`` as strings.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_sink(df: DataFrame, table: str, checkpoint: str, partition_by: tuple[str, ...] = ("dt",)) -> "TableSink":
    """Append a stream to a catalog table; see :class:`TableSink`."""
    return TableSink(df, table, checkpoint, partition_by)


class TableSink:
    """Streaming append into a catalog table, columns matched by position.

    Data-source tables (``USING parquet`` / ``orc``) get a file sink at the table's location,
    so commits are exactly once (create them with
    :func:`tidewater.sources.catalog.create_stream_table` so reads follow the sink's log).
    Hive-format tables (e.g. ``STORED AS AVRO``) are written per micro-batch with
    ``insertInto``, which is at least once: a micro-batch replayed after a failure between
    its insert and its commit is inserted again.
    """

    def __init__(self, df: DataFrame, table: str, checkpoint: str, partition_by: tuple[str, ...]):
        self.df, self.table, self.checkpoint, self.partition_by = df, table, checkpoint, partition_by

    def writer(self) -> DataStreamWriter:
        spark = self.df.sparkSession
        target = spark.table(self.table)
        by_position = self.df.select(
            *[F.col(src).alias(dst) for src, dst in zip(self.df.columns, target.columns)]
        )
        provider = _provider(spark, self.table)
        if provider in ("parquet", "orc", "json", "csv"):
            return (
                by_position.writeStream.format(provider)
                .option("checkpointLocation", self.checkpoint)
                .partitionBy(*self.partition_by)
                .option("path", _location(spark, self.table))
                .outputMode("append")
            )
        table = self.table

        def insert(batch: DataFrame, _batch_id: int) -> None:
            batch.write.insertInto(table)

        return by_position.writeStream.foreachBatch(insert).option("checkpointLocation", self.checkpoint)


def _describe(spark: SparkSession, table: str) -> dict:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {r[0]: r[1] for r in rows if r[0]}


def _provider(spark: SparkSession, table: str) -> str:
    return str(_describe(spark, table).get("Provider", "")).lower()


def _location(spark: SparkSession, table: str) -> str:
    return str(_describe(spark, table).get("Location", ""))


def topic_sink(
    df: DataFrame,
    topic: str,
    checkpoint: str,
    bootstrap_servers: str | None = None,
    path: str | None = None,
) -> DataStreamWriter:
    """Publish ``key, value`` rows to ``topic``.

    On a broker this is Spark's Kafka sink, which delivers at least once: carry the source
    identity in the key so consumers can drop repeats (``dropDuplicatesWithinWatermark``).
    Without a broker the records are stored as a topic frame under ``path`` through a file
    sink, which commits each micro-batch exactly once.
    """
    out = df.withColumn("topic", F.lit(topic))
    if bootstrap_servers:
        return (
            out.select("key", "value", "topic")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint)
        )
    if not path:
        raise ValueError("give bootstrap_servers or a path")
    return out.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)


def update_log_sink(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Record each micro-batch of an update-mode aggregate under ``path/batch_id=<n>``.

    A replayed batch overwrites its own folder, so the log stays exact across restarts;
    :func:`read_latest_updates` folds it to the current value per key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def read_latest_updates(spark: SparkSession, path: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The last emitted values per key of an update log."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("batch_id")).alias("_tw_last")
    )
    return latest.select(*keys, *[F.col(f"_tw_last.{c}").alias(c) for c in value_cols])


def console_sink(df: DataFrame, checkpoint: str | None = None, rows: int = 20, output_mode: str = "append") -> DataStreamWriter:
    """Print each micro-batch of an insert-only (or updated) result to the driver's console."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("numRows", str(rows)).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer
