"""Jobs that turn text messages (``name_messages``: a topic frame) into person and student records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.records import default_student_columns, random_int, sensor_record_json
from tidewater.functions.time import format_clock, time_bucket_dir, time_bucket_label
from tidewater.sources.tables import read_table
from tidewater.sources.topics import IDENTITY, drop_redeliveries, text_value

# Field order and types of a student record as its sinks declare it.
STUDENT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("is_cool", T.BooleanType()),
        T.StructField("db", T.DoubleType()),
    ]
)


def name_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_messages")


def _clock(clock) -> Column:
    if clock is None:
        return F.current_timestamp()
    return F.col(clock) if isinstance(clock, str) else clock


def person_records(
    frame: DataFrame,
    sensor=("sensor_01", 100, 10),
    seed: int = 0,
    dedup_within: str | None = "1 day",
) -> DataFrame:
    """One person per distinct message with a value: ``topic, partition, offset, name, age, ws``.

    ``name`` is the text unchanged, ``age`` a seeded pseudo-random integer in ``[0, 100)``
    drawn from the message identity (a replay draws the same age), ``ws`` the sensor
    record as JSON text.
    """
    kept = drop_redeliveries(frame.where(F.col("value").isNotNull()), dedup_within)
    return kept.select(
        *IDENTITY,
        text_value().alias("name"),
        random_int(100, seed, *IDENTITY).alias("age"),
        sensor_record_json(*sensor).alias("ws"),
    )


def student_records(frame: DataFrame, dedup_within: str | None = "1 day") -> DataFrame:
    """One default student record per distinct message, whatever its value (null included)."""
    return drop_redeliveries(frame.select(*IDENTITY), dedup_within).select("*", *default_student_columns())


def conform_schema(df: DataFrame, schema: T.StructType = STUDENT_SCHEMA) -> DataFrame:
    """Fit rows to a sink's declared field order and types; extra columns are dropped."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def enrich_person(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each distinct text message as a person: the text as name, a random age, a sensor record as JSON."""
    return person_records(name_messages(spark, data_dir), seed=seed)


def default_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """One default-valued student record per distinct message."""
    return student_records(name_messages(spark, data_dir))


def random_age(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A seeded random integer age in ``[0, 100)`` for each message row."""
    return name_messages(spark, data_dir).select(*IDENTITY, random_int(100, seed, *IDENTITY).alias("age"))


def clock_labels(frame: DataFrame, clock=None, pattern: str = "yyyy/MM/dd-HH") -> DataFrame:
    """Per message, the clock (processing time by default) formatted in the session zone."""
    return frame.select(*IDENTITY, format_clock(_clock(clock), pattern).alias("label"))


def bucket_labels(frame: DataFrame, clock=None, zone: str = "Asia/Shanghai", pattern: str = "yyyy-MM-dd_HH") -> DataFrame:
    """Per message, the bucket directory ``dt=<clock in zone, formatted>``."""
    return frame.select(*IDENTITY, time_bucket_dir(_clock(clock), zone, pattern).alias("bucket"))


def with_bucket(df: DataFrame, clock=None, zone: str = "Asia/Shanghai", pattern: str = "yyyy-MM-dd_HH") -> DataFrame:
    """Add the partition value ``dt`` (the bucket label without ``dt=``)."""
    return df.withColumn("dt", time_bucket_label(_clock(clock), zone, pattern))


def with_hour_label(df: DataFrame, clock=None) -> DataFrame:
    """Add the partition value ``dt``: the clock as ``yyyy/MM/dd-HH`` in the session zone."""
    return df.withColumn("dt", format_clock(_clock(clock), "yyyy/MM/dd-HH"))


DEFAULT_STUDENT_SQL = """
SELECT topic, "partition", "offset", 'zs' AS name, 1 AS age, true AS is_cool, 0.000001::DOUBLE AS db
FROM (SELECT DISTINCT topic, "partition", "offset" FROM name_messages)
"""
