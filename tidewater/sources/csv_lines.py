"""Headerless sensor CSV: parse lines into typed readings and quarantine the rest.

Layout per line: ``id,ts,vc``. The rules:

* a line that is blank after trimming white space is skipped (neither kept nor rejected);
* one trailing carriage return is ignored;
* a line is valid when it has exactly three fields, ``ts`` is an optionally signed integer
  that fits a bigint and ``vc`` is empty (null) or an optionally signed integer that fits an int;
* double quotes around ``id`` are removed and an empty ``id`` is null; nothing is trimmed,
  so spaces are part of the id;
* every other line, a header line included, is rejected with a reason.

All of it is column expressions, so parsing stays in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_ms_to_second_time

_INT = r"^[+-]?[0-9]+\z"


def parse_sensor_lines(lines: DataFrame, line: str = "line", sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into ``(valid, rejected)``.

    ``valid`` keeps the input's other columns and adds ``id, ts, vc``; ``rejected`` keeps the
    input row and adds ``reason`` (``field_count``, ``bad_ts`` or ``bad_vc``).
    """
    raw = F.col(line)
    body = F.regexp_replace(raw, r"\r\z", "")
    pattern = sep if sep not in ".$|()[]{}^?*+\\" else "\\" + sep
    # the split sits in a one-element explode so it runs once per line, not once per field use
    staged = lines.where(raw.isNotNull() & ~raw.rlike(r"^\s*$")).select(
        "*", F.explode(F.array(F.split(body, pattern, -1))).alias("_tw_fields")
    )
    fields = F.col("_tw_fields")
    id_raw = F.try_element_at(fields, F.lit(1))
    unquoted = F.when(
        (F.length(id_raw) >= 2) & id_raw.startswith('"') & id_raw.endswith('"'),
        F.expr("substring(_tw_id_raw, 2, length(_tw_id_raw) - 2)"),
    ).otherwise(id_raw)
    staged = (
        staged.withColumn("_tw_nf", F.size(fields))
        .withColumn("_tw_id_raw", id_raw)
        .withColumn("_tw_ts_raw", F.try_element_at(fields, F.lit(2)))
        .withColumn("_tw_vc_raw", F.try_element_at(fields, F.lit(3)))
    )
    staged = (
        staged.withColumn("_tw_id", unquoted)
        .withColumn("_tw_ts", F.when(F.col("_tw_ts_raw").rlike(_INT), F.col("_tw_ts_raw").try_cast("bigint")))
        .withColumn("_tw_vc", F.when(F.col("_tw_vc_raw").rlike(_INT), F.col("_tw_vc_raw").try_cast("int")))
    )
    reason = (
        F.when(F.col("_tw_nf") != 3, F.lit("field_count"))
        .when(F.col("_tw_ts").isNull(), F.lit("bad_ts"))
        .when((F.col("_tw_vc_raw") != "") & F.col("_tw_vc").isNull(), F.lit("bad_vc"))
    )
    staged = staged.withColumn("_tw_reason", reason)
    helper = ["_tw_fields", "_tw_nf", "_tw_id_raw", "_tw_ts_raw", "_tw_vc_raw", "_tw_id", "_tw_ts", "_tw_vc", "_tw_reason"]
    valid = (
        staged.where(F.col("_tw_reason").isNull())
        .withColumn("id", F.when(F.col("_tw_id") != "", F.col("_tw_id")))
        .withColumn("ts", F.col("_tw_ts"))
        .withColumn("vc", F.col("_tw_vc"))
        .drop(*helper)
    )
    rejected = staged.where(F.col("_tw_reason").isNotNull()).withColumn("reason", F.col("_tw_reason")).drop(*helper)
    return valid, rejected


def with_second_time(readings: DataFrame, ts: str = "ts", name: str = "t") -> DataFrame:
    """Add the computed event-time column ``t``: ``ts`` (epoch ms) cut to whole seconds."""
    return readings.withColumn(name, epoch_ms_to_second_time(ts))


def read_sensor_files(
    spark: SparkSession, path: str, sep: str = ",", streaming: bool = False, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Headerless CSV files with the declared schema ``id, ts, vc``, as ``(valid, rejected)``.

    Files are read as lines and parsed by :func:`parse_sensor_lines`, so files with carriage
    returns are fine. ``rejected`` has ``line`` and ``reason``. As a stream, new files are read
    as they land, at most ``files_per_batch`` in a micro-batch.
    """
    reader = (spark.readStream if streaming else spark.read).format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    valid, rejected = parse_sensor_lines(reader.load(path).withColumnRenamed("value", "line"), sep=sep)
    return valid.drop("line"), rejected


def register_sensor_file_table(
    spark: SparkSession, name: str, path: str, watermark_delay: str | None = None, streaming: bool = False
) -> DataFrame:
    """Declare sensor files as a view with a computed event-time column ``t``.

    ``t`` is the reading's time cut to whole seconds. A streaming view gets a watermark with
    ``watermark_delay``. Lines that are no readings are in view ``<name>_rejected``.
    """
    valid, rejected = read_sensor_files(spark, path, streaming=streaming)
    df = with_second_time(valid)
    if watermark_delay and streaming:
        df = df.withWatermark("t", watermark_delay)
    df.createOrReplaceTempView(name)
    rejected.createOrReplaceTempView(f"{name}_rejected")
    return df
