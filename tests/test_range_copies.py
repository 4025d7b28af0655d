"""A table copied range by range while it changes, against the table's state after every change."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from tidewater.operators.cdc import RangeCopy, current_state, live_snapshot
from tidewater.sources.topics import TOPIC_SCHEMA

TOPIC = "server.shop.item"
SCHEMA = "id bigint, name string"
START = {1: "a", 2: "b", 5: "e", 6: "f"}
# made up for the test: time, operation, id and name of each change
CHANGES = [(10, "u", 1, "a2"), (20, "d", 2, None), (30, "u", 5, "e2"), (40, "c", 9, "i"), (50, "u", 1, "a3"), (60, "d", 6, None), (70, "c", 0, "z")]


def state_at(ms):
    rows = dict(START)
    for at, op, key, name in CHANGES:
        if at < ms:
            rows.pop(key, None)
            if op != "d":
                rows[key] = name
    return rows


def events(spark):
    when = datetime.datetime(2026, 1, 1)
    rows = []
    for n, (ms, op, key, name) in enumerate(CHANGES):
        value = {"op": op, "after": None if op == "d" else {"id": key, "name": name}, "source": {"ts_ms": ms}}
        message = (json.dumps({"id": key}).encode(), json.dumps(value).encode(), TOPIC, 0, n, when, 0)
        rows += [message, message] if n % 3 == 0 else [message]  # some are delivered twice
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_ranges_read_at_different_times_add_up_to_the_current_table(spark):
    copies = []
    for first, end, ms in [(5, 100, 55), (1, 3, 15), (3, 5, 35)]:
        rows = [(k, v) for k, v in state_at(ms).items() if (first if first > 1 else 0) <= k < end]
        copies.append(RangeCopy(first, ms, spark.createDataFrame(rows, SCHEMA)))
    got = live_snapshot(copies, events(spark), TOPIC).orderBy(F.col("offset").asc_nulls_first()).collect()
    assert [r["offset"] for r in got if r["offset"] is not None] == [1, 4, 5, 6]  # the others were seen by their range
    table = {}
    for r in got:
        table.pop(r["id"], None)
        if r["operation"] != "delete":
            table[r["id"]] = r["name"]
    want = current_state(spark.createDataFrame(list(START.items()), SCHEMA), events(spark), TOPIC)
    assert table == {r["id"]: r["name"] for r in want.collect()} == state_at(1000)


def test_one_range_without_rows_keeps_every_later_change(spark):
    copy = RangeCopy(0, 0, spark.createDataFrame([], SCHEMA))
    assert live_snapshot([copy], events(spark), TOPIC).count() == len(CHANGES)
