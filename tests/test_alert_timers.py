"""Users with pending alert timers, against a count of every timer after every micro-batch."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.patterns import pending_alert_users


def counted(events, within, delay):
    batches = sorted({b for *_, b in events})
    found = []
    for k in batches:
        earlier = [t for _, t, _, b in events if b < k]
        mark = max(earlier) - delay if earlier else None
        came = [e for e in events if e[3] <= k]
        pending = {
            user
            for user, t, flag, _ in came
            if flag == "fail"
            and (mark is None or t + within > mark)
            and not any(u == user and f == "success" and t <= s < t + within for u, s, f, _ in came)
        }
        found.append((k, len(pending)))
    return found


@pytest.mark.parametrize(("delay", "block"), [(0, 5), (12, 7), (1000, 3600)])
def test_pending_users_equal_a_count_of_every_timer(spark, delay, block):
    rng = random.Random(delay)
    events = []
    for n in range(600):
        user = "hot" if rng.random() < 0.3 else f"u{rng.randrange(9)}"
        events.append((user, n // 6 + rng.randrange(-8, 8), rng.choice(["fail", "fail", "fail", "success", "locked", None]), n // 50 * 2))
    df = spark.createDataFrame(events, "user string, t bigint, flag string, batch int")
    got = pending_alert_users(df, "user", "t", "batch", F.col("flag") == "fail", F.col("flag") == "success", 5, delay, block)
    assert sorted(map(tuple, got.collect())) == counted(events, 5, delay)
    assert pending_alert_users(df.where("false"), "user", "t", "batch", F.col("flag") == "fail", F.col("flag") == "success").count() == 0
