"""Event patterns per key: sequences of adjacent events within a bound, and alerts on repeated failures.

Both are computed on whole tables with time blocks, so a user with a large share of the
events is split over many tasks (see :mod:`tidewater.operators.ordered`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_text_to_seconds, representable_seconds
from tidewater.functions.util import floor_div
from tidewater.operators.ordered import even_blocks, forward_range_sums, with_previous

FAIL = "fail"
SUCCESS = "success"


def login_events(logins: DataFrame, user: str = "userId", time_text: str = "eventTime") -> DataFrame:
    """Logins that are events: a non-null user and an epoch-second time; adds ``t`` (bigint seconds)."""
    return logins.withColumn("t", epoch_text_to_seconds(F.col(time_text))).where(
        F.col(user).isNotNull() & F.col("t").isNotNull()
    )


def event_sequences(
    events: DataFrame,
    key: str,
    t: str,
    tie: str,
    steps: Sequence[Column],
    within: int,
    first: Sequence[str],
    block_seconds: int | None = None,
) -> DataFrame:
    """Last events of sequences of adjacent events of a key that fit ``steps``, one condition each, in order.

    The last event comes less than ``within`` after the first. Events are ordered by ``(t, tie)``; any
    event in between breaks a sequence, and sequences may overlap. A null condition doesn't hold. Adds
    ``first``, a struct of those columns of the sequence's first event. A key with very many events
    is worked on in blocks of about equal size, or in time blocks of ``block_seconds`` if given.
    """
    fits = [f"_tw_fits_{i}" for i in range(len(steps))]
    flagged = events.withColumns({name: F.coalesce(step, F.lit(False)) for name, step in zip(fits, steps)})
    block = floor_div(t, block_seconds) if block_seconds else even_blocks(events, [key], [t, tie])
    before = [f"_tw_before_{i}" for i in range(1, len(steps))]
    columns = list(dict.fromkeys([*first, t]))
    placed = with_previous(flagged, [key], [t, tie], [*columns, *fits[:-1]], block, before) if before else flagged
    matched = F.col(fits[-1])
    for i, name in enumerate(before, 1):
        matched = matched & F.coalesce(F.col(name)[fits[-1 - i]], F.lit(False))
    start = F.col(before[-1]) if before else F.struct(*columns)
    near = F.try_subtract(F.col(t), start[t]) < F.lit(within)  # null if too far apart for a bigint
    return placed.where(matched & near).withColumn("first", F.struct(*[start[c].alias(c) for c in first])).drop(*fits, *before)


def adjacent_pairs(
    events: DataFrame,
    key: str,
    t: str,
    tie: str,
    first: Column,
    second: Column,
    within: int,
    keep: list[str],
    block_seconds: int | None = None,
) -> DataFrame:
    """The ``keep`` columns of the first event of each :func:`event_sequences` match of two steps."""
    return event_sequences(events, key, t, tie, [first, second], within, keep, block_seconds).select("first.*")


def failure_alerts(
    events: DataFrame,
    key: str,
    t: str,
    failure: Column,
    success: Column,
    n: int = 3,
    within: int = 5,
    block_seconds: int = 86_400,
) -> DataFrame:
    """Alerts for failures at ``t0`` whose span ``[t0, t0 + within)`` holds ``>= n`` failures and no success.

    One row per key and distinct ``t0``: ``key, first_fail_time, alert_time, failures``.
    Times are integer seconds in ``t``; the output times are timestamps, so events at times that
    no timestamp can show are left out. Events of a key and second are summed up first, so a time block
    of ``block_seconds`` holds at most one row of a key for each second.
    """
    seconds = events.where(representable_seconds(t)).groupBy(key, t).agg(
        F.count_if(failure).alias("_tw_failed"), F.count_if(success).alias("_tw_succeeded")
    )
    totals = {"failures": F.col("_tw_failed"), "_tw_successes": F.col("_tw_succeeded")}
    counted = forward_range_sums(seconds, [key], t, within, block_seconds, totals)
    return counted.where((F.col("_tw_failed") > 0) & (F.col("failures") >= n) & (F.col("_tw_successes") == 0)).select(
        F.col(key),
        F.timestamp_seconds(F.col(t)).alias("first_fail_time"),
        F.timestamp_seconds(F.col(t) + F.lit(within)).alias("alert_time"),
        F.col("failures"),
    )


def pending_alert_users(
    events: DataFrame, key: str, t: str, batch: str, failure: Column, success: Column, within: int = 5, delay: int = 86_400, block_seconds: int = 86_400
) -> DataFrame:
    """How many users the alert stream keeps a timer for after each micro-batch: ``batch, pending_users``.

    A failure at ``t0`` that comes in ``batch`` starts a timer for ``t0 + within``. The timer ends in
    the first batch whose watermark has reached that time, or in which a success of that user with a
    time in ``[t0, t0 + within)`` has come. A batch's watermark is the largest time of all batches
    before it, less ``delay`` seconds.

    Each timer becomes the batches in which it starts and ends. Of a user's timers, those that
    overlap count as one, and the running sum of starts and ends is the number of users. No timer is
    compared with the batches between. Only batches with events are listed; there
    must be few enough of them for their watermarks to fit one expression.
    """
    tops = events.groupBy(batch).agg(F.max(t).alias("top"))
    before = F.max("top").over(Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1))
    marks = tops.select(F.col(batch).alias("batch"), F.try_subtract(before, F.lit(delay)).alias("mark"))
    passed = F.array(*[F.struct(F.lit(b).alias("batch"), F.lit(m).cast("bigint").alias("mark")) for b, m in marks.orderBy("batch").collect() if m is not None] or [F.lit(None).cast("struct<batch: int, mark: bigint>")])
    seconds = events.groupBy(key, t, batch).agg(F.count_if(failure).alias("failed"), F.min(F.when(success, F.col(batch))).alias("answer"))
    timers = forward_range_sums(seconds, [key], t, within, block_seconds, {}, {"_tw_answered": F.col("answer")}).where("failed > 0")
    due = F.get(F.filter(passed, lambda m: F.try_subtract(m["mark"], F.col(t)) >= within), F.lit(0))["batch"]
    spans = timers.select(key, F.col(batch).alias("start"), F.least(due, "_tw_answered").alias("end"))
    never = F.lit(2**31 - 1)
    longest = spans.groupBy(key, "start").agg(F.max(F.coalesce("end", never)).alias("end")).where("end > start")
    earlier = F.max("end").over(Window.partitionBy(key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    apart = longest.withColumn("start", F.greatest("start", earlier)).where("end > start")
    changes = apart.select(F.explode(F.array(F.struct(F.col("start").alias("batch"), F.lit(1).alias("n")), F.struct(F.col("end").alias("batch"), F.lit(-1).alias("n")))).alias("c"))
    steps = changes.select("c.*").unionByName(marks.select("batch", F.lit(0).alias("n"))).groupBy("batch").agg(F.sum("n").alias("n"))
    return steps.where(F.col("batch") < never).select("batch", F.sum("n").over(Window.orderBy("batch")).alias("pending_users"))
