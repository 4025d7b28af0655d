"""Topic frames: message-topic records as DataFrames.

A *topic frame* has Spark's Kafka source columns ``key, value, topic, partition, offset,
timestamp, timestampType``. The readers below return one from a broker (``format("kafka")``)
or from stored records (Parquet with the same columns), so every operator here runs
unchanged on either. A message is identified by ``(topic, partition, offset)``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a topic frame, as Spark's Kafka source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

IDENTITY = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    topics: str | list[str],
    bootstrap_servers: str | None = None,
    path: str | None = None,
    streaming: bool = False,
    starting_offsets: dict | str | None = None,
    read_committed: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """Read ``topics`` from a broker, or from stored records at ``path``.

    With a broker, ``starting_offsets`` is passed as Kafka's ``startingOffsets`` (a checkpoint
    then takes over on restart) and ``read_committed`` sets ``kafka.isolation.level``, so
    records of aborted transactions are never read. With stored records, the same offsets
    become a filter (:func:`from_offsets`).
    """
    names = [topics] if isinstance(topics, str) else list(topics)
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
            "subscribe", ",".join(names)
        )
        if read_committed:
            reader = reader.option("kafka.isolation.level", "read_committed")
        if starting_offsets is not None:
            reader = reader.option(
                "startingOffsets", starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
            )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("give bootstrap_servers or a path of stored records")
    if streaming:
        frame = spark.readStream.schema(TOPIC_SCHEMA).format("parquet").options(**(options or {})).load(path)
    else:
        frame = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    frame = frame.where(F.col("topic").isin(names))
    if isinstance(starting_offsets, dict):
        frame = from_offsets(frame, starting_offsets)
    return frame


def from_offsets(frame: DataFrame, offsets: dict) -> DataFrame:
    """Keep records at or after stored offsets, ``{topic: {partition: offset}}``.

    A partition without a stored offset starts at its earliest record. The condition is a
    plain predicate on ``topic, partition, offset``, so it reaches the Parquet scan.
    """
    kept = None
    listed = []
    for topic, parts in offsets.items():
        for partition, offset in parts.items():
            cond = (F.col("topic") == topic) & (F.col("partition") == int(partition))
            listed.append(cond)
            term = cond & (F.col("offset") >= F.lit(int(offset)))
            kept = term if kept is None else kept | term
    if not listed:
        return frame
    unlisted = ~_any(listed)
    return frame.where(kept | unlisted)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def from_timestamp(frame: DataFrame, start) -> DataFrame:
    """Keep records appended at or after ``start`` (Kafka's ``startingTimestamp``)."""
    return frame.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))


def committed_records(frame: DataFrame) -> DataFrame:
    """Key, value and position of each record: ``key, value, topic, partition, offset, timestamp``.

    Committed-only reading is the broker read option (``read_committed`` in
    :func:`read_topic`); stored records hold committed records only.
    """
    return frame.select("key", "value", "topic", "partition", "offset", "timestamp")


def drop_redeliveries(frame: DataFrame, within: str | None = "1 day", watermarked: bool = False) -> DataFrame:
    """One row per ``(topic, partition, offset)``; repeated deliveries are identical copies.

    On a stream the deduplication state must expire. By default it is kept for ``within``
    of processing time after a message first arrives: the horizon is a watermark on the
    arrival clock, which never falls behind a new micro-batch, so no original message is
    dropped as late however far out of order the topic's partitions arrive. Pass
    ``watermarked=True`` when the frame already carries an event-time watermark; that one
    then bounds the state. ``within=None`` keeps every identity in state.
    """
    if not frame.isStreaming:
        # a record's identity fixes all of its fields, so whole-row distinct is identity dedup;
        # it groups on the row itself and runs as a hash aggregate
        if any(isinstance(f.dataType, (T.MapType, T.VariantType)) for f in frame.schema.fields):
            return frame.dropDuplicates(IDENTITY)
        return frame.distinct()
    if watermarked:
        return frame.dropDuplicatesWithinWatermark(IDENTITY)
    if within is None:
        return frame.dropDuplicates(IDENTITY)
    arrival = "_tw_arrival"
    return (
        frame.withColumn(arrival, F.current_timestamp())
        .withWatermark(arrival, within)
        .dropDuplicatesWithinWatermark(IDENTITY)
        .drop(arrival)
    )


def text_value(col: str = "value") -> Column:
    """A message value decoded as UTF-8 text; null stays null."""
    return F.col(col).cast("string")


_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def with_parsed_json(frame: DataFrame, source: str = "value", name: str = "_tw_v") -> DataFrame:
    """Add ``name``: the message text parsed into a variant (null unless all of it is one JSON value).

    The parser stops at the end of the first value. So the text is parsed as the first element
    of an array that ends with its checksum: with more text behind the value, the checksum isn't
    the second element. Invalid UTF-8 is no JSON, and neither is an object that names a field
    twice. The parse and its result each sit in a one-element ``explode``, so the optimizer cannot
    copy them into every filter and field extraction: each message is parsed once.
    """
    text = F.col(source).cast("string")
    mark = F.xxhash64(source)
    wrapped = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    pair = frame.select("*", F.explode(F.array(wrapped)).alias("_tw_pair"))
    whole = F.try_variant_get("_tw_pair", "$[1]", "bigint") == mark
    alone = F.try_variant_get("_tw_pair", "$[2]", "variant").isNull()
    value = F.when(whole & alone, F.try_variant_get("_tw_pair", "$[0]", "variant"))
    return pair.select("*", F.explode(F.array(value)).alias(name)).drop("_tw_pair")


def _kind(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_tw_v, '{path}'))")


def decode_sensor_json(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode sensor messages ``{"id": string, "ts": integer, "vc": integer|null}``.

    A value is valid when it is a JSON object whose ``id`` is a string, ``ts`` an integer that
    fits a bigint and ``vc`` an integer that fits an int, JSON null or absent. Extra fields
    are ignored and field order is free. Returns ``(valid, rejected)``: ``valid`` adds
    ``id, ts, vc`` to the frame's columns; ``rejected`` adds ``reason``: ``null_value``,
    ``bad_json`` (not a JSON object) or ``bad_field`` (e.g. quoted numbers, decimal ``vc``).
    """
    parsed = with_parsed_json(frame)
    is_object = F.schema_of_variant(F.col("_tw_v")).startswith("OBJECT")
    id_ok = _kind("$.id") == "STRING"
    ts_ok = _kind("$.ts").isin(*_INTEGER_TYPES)
    vc_kind = _kind("$.vc")
    vc_int = F.expr("try_variant_get(_tw_v, '$.vc', 'int')")
    vc_ok = vc_kind.isNull() | (vc_kind == "VOID") | (vc_kind.isin(*_INTEGER_TYPES) & vc_int.isNotNull())
    ts_val = F.expr("try_variant_get(_tw_v, '$.ts', 'bigint')")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_tw_v").isNull() | ~is_object, F.lit("bad_json"))
        .when(~(id_ok & ts_ok & ts_val.isNotNull() & vc_ok), F.lit("bad_field"))
    )
    staged = parsed.withColumn("_tw_reason", reason)
    valid = (
        staged.where(F.col("_tw_reason").isNull())
        .withColumn("id", F.expr("variant_get(_tw_v, '$.id', 'string')"))
        .withColumn("ts", ts_val)
        .withColumn("vc", vc_int)
        .drop("_tw_v", "_tw_reason")
    )
    rejected = staged.where(F.col("_tw_reason").isNotNull()).withColumn("reason", F.col("_tw_reason")).drop(
        "_tw_v", "_tw_reason"
    )
    return valid, rejected


def sensor_json_value(id_col: str = "id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """A sensor row as a JSON message value with exactly ``id, ts, vc`` (a null ``vc`` is left out)."""
    return F.to_json(F.struct(F.col(id_col).alias("id"), F.col(ts_col).alias("ts"), F.col(vc_col).alias("vc")))


def write_topic_batch(frame: DataFrame, topic: str, bootstrap_servers: str | None = None, path: str | None = None) -> None:
    """Publish ``key, value`` rows to ``topic`` on a broker, or append them as stored records at ``path``."""
    out = frame.withColumn("topic", F.lit(topic))
    if bootstrap_servers:
        out.select("key", "value", "topic").write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).save()
    elif path:
        out.write.mode("append").parquet(path)
    else:
        raise ValueError("give bootstrap_servers or a path")
