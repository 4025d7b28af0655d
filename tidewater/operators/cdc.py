"""Database change events: filter, reshape, start positions, snapshot union and merge.

Change events arrive on topics named ``<server>.<database>.<table>`` with a JSON value
``{"before", "after", "source", "op", "ts_ms"}`` (``op``: ``r`` snapshot read, ``c`` create,
``u`` update, ``d`` delete) and a JSON key holding the primary key. A delete is followed by
a tombstone: the same key with a null value. Row images carry times as epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.records import name_part
from tidewater.functions.time import epoch_ms_to_event_time
from tidewater.sources.topics import drop_redeliveries, from_offsets, from_timestamp, with_parsed_json

# Change-event operation codes and the names they are reported under.
OPERATIONS = {"r": "read", "c": "create", "u": "update", "d": "delete"}


def operation_name(op: Column) -> Column:
    """Operation code to its name; unknown codes give null."""
    out = None
    for code, name in OPERATIONS.items():
        out = (F.when(op == code, F.lit(name))) if out is None else out.when(op == code, F.lit(name))
    return out


def topic_name_parts(frame: DataFrame, topic: str = "topic") -> DataFrame:
    """Add ``server, database, table``: the first three dot-separated parts of the topic (null if missing)."""
    return (
        frame.withColumn("server", name_part(F.col(topic), 1))
        .withColumn("database", name_part(F.col(topic), 2))
        .withColumn("table", name_part(F.col(topic), 3))
    )


def _table_condition(databases: Sequence[str], tables: Sequence[str] | None) -> Column:
    db = name_part(F.col("topic"), 2)
    tb = name_part(F.col("topic"), 3)
    cond = db.isin(*databases)
    if tables:
        cond = cond & F.concat_ws(".", db, tb).isin(*tables)
    return F.coalesce(cond, F.lit(False))


def table_filter(frame: DataFrame, databases: Sequence[str], tables: Sequence[str] | None = None) -> DataFrame:
    """Keep events of listed databases and, when ``tables`` is non-empty, listed ``database.table`` names.

    Kept rows are unchanged, tombstones and redeliveries included.
    """
    return frame.where(_table_condition(databases, tables))


def start_position(
    frame: DataFrame,
    mode: str = "initial",
    timestamp=None,
    offsets: dict | None = None,
) -> DataFrame:
    """Existing events kept under a start mode: ``initial`` / ``earliest`` (all),
    ``timestamp`` (appended at or after ``timestamp``), ``offsets`` (``{topic: {partition: offset}}``,
    partitions not listed from their start) or ``latest`` (none)."""
    if mode in ("initial", "earliest"):
        return frame
    if mode == "timestamp":
        return from_timestamp(frame, timestamp)
    if mode == "offsets":
        return from_offsets(frame, offsets or {})
    if mode == "latest":
        return frame.where(F.lit(False))
    raise ValueError(f"unknown start mode {mode!r}")


def parse_events(frame: DataFrame) -> DataFrame:
    """Add the parsed value ``_ev`` (a variant), ``op``, ``operation``, ``database`` and ``table``."""
    return (
        with_parsed_json(frame, "value", "_ev")
        .withColumn("op", F.expr("try_variant_get(_ev, '$.op', 'string')"))
        .withColumn("operation", operation_name(F.col("op")))
        .withColumn("database", name_part(F.col("topic"), 2))
        .withColumn("table", name_part(F.col("topic"), 3))
    )


def after_image_json() -> Column:
    """The after-image as JSON text, fields in their source order; ``{}`` for a delete, so a
    delete loses its key."""
    return F.when(F.col("op") == "d", F.lit("{}")).otherwise(
        F.get_json_object(F.col("value").cast("string"), "$.after")
    )


def flatten(
    frame: DataFrame,
    databases: Sequence[str],
    tables: Sequence[str] | None = None,
    dedup_within: str | None = "1 day",
) -> DataFrame:
    """Reshape events to ``topic, partition, offset, operation, data, database, table``.

    Tombstones are skipped, redeliveries dropped, and only listed databases and tables kept.
    ``data`` is the after-image as JSON text, ``{}`` for deletes.
    """
    kept = drop_redeliveries(table_filter(frame, databases, tables).where(F.col("value").isNotNull()), dedup_within)
    return parse_events(kept).select(
        "topic", "partition", "offset", "operation", after_image_json().alias("data"), "database", "table"
    )


def raw_events(
    frame: DataFrame,
    databases: Sequence[str],
    tables: Sequence[str] | None = None,
    dedup_within: str | None = "1 day",
) -> DataFrame:
    """Each kept event as one unchanged text record: ``topic, partition, offset, value``."""
    kept = drop_redeliveries(table_filter(frame, databases, tables).where(F.col("value").isNotNull()), dedup_within)
    return kept.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def key_field(name: str, dtype: str = "bigint") -> Column:
    """A field of the JSON message key."""
    return F.expr(f"try_variant_get(try_parse_json(cast(key as string)), '$.{name}', '{dtype}')")


def _image_json(snapshot: DataFrame) -> Column:
    cols = []
    for f in snapshot.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_millis(c.cast("timestamp"))
        cols.append(c.alias(f.name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def snapshot_union(
    snapshot: DataFrame,
    changes: DataFrame,
    topic: str,
    key: str = "id",
) -> DataFrame:
    """A table snapshot tagged as read events, then the table's change events, as one record set.

    Returns ``id, offset, operation, data, database, table``: snapshot rows (offset null, data
    the row as JSON with times in epoch ms) first, then every non-tombstone event of ``topic``.
    """
    db, tb = topic.split(".")[1], topic.split(".")[2]
    snap = snapshot.select(
        F.col(key).cast("bigint").alias("id"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit("read").alias("operation"),
        _image_json(snapshot).alias("data"),
        F.lit(db).alias("database"),
        F.lit(tb).alias("table"),
    )
    events = drop_redeliveries(changes.where((F.col("topic") == topic) & F.col("value").isNotNull()))
    chg = parse_events(events).select(
        key_field(key).alias("id"), "offset", "operation", after_image_json().alias("data"), "database", "table"
    )
    return snap.unionByName(chg)


def _images(snapshot: DataFrame) -> list[Column]:
    """The after-image's fields with the snapshot's names and types; times in images are epoch ms."""
    columns = []
    for f in snapshot.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = epoch_ms_to_event_time(F.expr(f"try_variant_get(_ev, '$.after.{f.name}', 'bigint')"))
        else:
            c = F.expr(f"try_variant_get(_ev, '$.after.{f.name}', '{f.dataType.simpleString()}')")
        columns.append(c.cast(f.dataType).alias(f.name))
    return columns


@dataclass(frozen=True)
class RangeCopy:
    """Rows of one range of a table's keys, and the time at which they were read.

    The range starts at key ``first`` and ends where the next one starts; the lowest range also takes
    all keys below. ``read_ms`` (epoch ms) is its position in the table's change stream.
    """

    first: int
    read_ms: int
    rows: DataFrame


def live_snapshot(copies: Sequence[RangeCopy], changes: DataFrame, topic: str, key: str = "id") -> DataFrame:
    """A table that was read range by range while it changed, with the changes that each range hadn't seen.

    Returns the key, ``offset``, ``operation`` and the table's other columns: every row read (offset null),
    and every event of ``topic`` from its range's reading on, with its after-image. Applied in that order,
    they give the table's current state. Ranges can be read at any time, in parallel or one by one.
    An event without a time is kept, as to apply it again changes nothing.
    """
    copies = sorted(copies, key=lambda c: c.first)
    schema = copies[0].rows.schema
    others = [n for n in schema.names if n != key]
    read_ms = F.lit(copies[0].read_ms)
    if len(copies) > 1:
        starts = F.when(F.col("_tw_key") >= copies[-1].first, F.lit(copies[-1].read_ms))
        for c in reversed(copies[1:-1]):
            starts = starts.when(F.col("_tw_key") >= c.first, F.lit(c.read_ms))
        read_ms = starts.otherwise(read_ms)
    events = parse_events(drop_redeliveries(changes.where((F.col("topic") == topic) & F.col("value").isNotNull())))
    timed = events.withColumns(
        {"_tw_key": key_field(key).cast(schema[key].dataType), "_tw_ms": F.expr("try_variant_get(_ev, '$.source.ts_ms', 'bigint')")}
    )
    unseen = timed.where(F.col("operation").isNotNull() & F.coalesce(F.col("_tw_ms") >= read_ms, F.lit(True)))
    found = unseen.select(F.col("_tw_key").alias(key), "offset", "operation", F.struct(*_images(copies[0].rows)).alias("_tw_row"))
    out = found.select(key, "offset", "operation", *[F.col("_tw_row")[n].alias(n) for n in others])
    for c in copies:
        read = c.rows.select(key, F.lit(None).cast("bigint").alias("offset"), F.lit(OPERATIONS["r"]).alias("operation"), *others)
        out = out.unionByName(read)
    return out


def row_history(snapshot: DataFrame, changes: DataFrame, topic: str, key: str = "id", since: str = "updated_at") -> DataFrame:
    """Every version of every row of a table, with the time span in which it held.

    A snapshot row is its key's first version, valid from ``since``. Each create, update or read
    event of ``topic`` opens a version with its after-image; any event ends the one before it. Adds
    ``version`` (from 1 per key), ``valid_from`` and ``valid_to`` (null while current). A key's
    versions are ordered by event offset and worked on together.
    """
    names = [f.name for f in snapshot.schema.fields]
    events = parse_events(drop_redeliveries(changes.where((F.col("topic") == topic) & F.col("value").isNotNull())))
    changed = events.where(F.col("op").isin("c", "u", "r", "d")).select(
        key_field(key).cast(snapshot.schema[key].dataType).alias("_tw_key"),
        F.struct(*_images(snapshot)).alias("_tw_row"),
        F.col("offset").alias("_tw_order"),
        (F.col("op") != "d").alias("_tw_opens"),
        epoch_ms_to_event_time(F.expr("try_variant_get(_ev, '$.source.ts_ms', 'bigint')")).alias("valid_from"),
    )
    first = snapshot.select(
        F.col(key).alias("_tw_key"),
        F.struct(*names).alias("_tw_row"),
        F.lit(-1).cast("bigint").alias("_tw_order"),
        F.lit(True).alias("_tw_opens"),
        F.col(since).alias("valid_from"),
    )
    order = Window.partitionBy("_tw_key").orderBy("_tw_order")
    version = F.sum(F.col("_tw_opens").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    spans = first.unionByName(changed).withColumns({"valid_to": F.lead("valid_from").over(order), "version": version})
    return spans.where("_tw_opens").select("_tw_row.*", "version", "valid_from", "valid_to")


def last_changes(snapshot: DataFrame, changes: DataFrame, topic: str, key: str = "id") -> DataFrame:
    """The last change per key among events of ``topic``: the key, ``place`` (partition, offset) and ``change``.

    ``change`` holds whether the row was deleted, and its after-image with the snapshot's columns.
    """
    events = parse_events(changes.where((F.col("topic") == topic) & F.col("value").isNotNull())).where(
        F.col("op").isin("c", "u", "r", "d")
    )
    placed = events.select(
        key_field(key).cast(snapshot.schema[key].dataType).alias(key),
        F.struct(F.col("partition").cast("bigint").alias("p"), F.col("offset").alias("o")).alias("place"),
        F.struct((F.col("op") == "d").alias("deleted"), F.struct(*_images(snapshot)).alias("row")).alias("change"),
    )
    return placed.groupBy(key).agg(F.max("place").alias("place"), F.max_by("change", "place").alias("change"))


def apply_changes(snapshot: DataFrame, last: DataFrame, key: str = "id") -> DataFrame:
    """A table after the ``last`` change of each key: snapshot rows stay where no event touched their key."""
    untouched = snapshot.join(last.select(key), on=key, how="left_anti").select(*snapshot.columns)
    return untouched.unionByName(last.where(~F.col("change.deleted")).select("change.row.*"))


def current_state(snapshot: DataFrame, changes: DataFrame, topic: str, key: str = "id") -> DataFrame:
    """Contents of a table after applying its change events to a snapshot.

    Events of ``topic`` with a value are applied per key in ``(partition, offset)`` order:
    create, update and read set the row to the after-image, delete removes it, so the last
    event per key decides. It is found with one partial aggregation over the events; the snapshot
    is shuffled once and never aggregated. A replayed event changes nothing.
    Times in images are epoch ms and come back as timestamps.
    """
    return apply_changes(snapshot, last_changes(snapshot, changes, topic, key), key)
