"""Properties over generated inputs, and boundary cases."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidewater.operators.lateness import arrival_watermark, drop_late_rows
from tidewater.operators.patterns import adjacent_pairs, failure_alerts

SCHEMA = "seq bigint, id string, ts bigint, vc int"

# made-up readings: a few ids (case and spaces differ), times around the epoch, levels up to the int maximum
readings_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None, "A", "a "]),
        st.integers(min_value=-5_000, max_value=200_000),
        st.one_of(st.none(), st.integers(min_value=-1, max_value=2_147_483_647)),
    ),
    min_size=0,
    max_size=40,
)

PROFILE = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, items):
    return spark.createDataFrame([(i, k, ts, v) for i, (k, ts, v) in enumerate(items)], SCHEMA)


@PROFILE
@given(items=readings_strategy, block=st.integers(min_value=1, max_value=16))
def test_disorder_within_the_delay_drops_nothing(spark, items, block):
    # arrival order equals time order, so with any positive delay no row is late
    ordered = sorted(items, key=lambda x: x[1])
    df = frame(spark, ordered)
    kept = drop_late_rows(arrival_watermark(df, "seq", "ts", 1, block_rows=block), "ts", 10_000, "watermark_ms")
    assert kept.count() == df.count()


def test_gap_equal_to_the_bound_is_not_a_match(spark):
    rows = [(0, "u", "fail", 10), (1, "u", "fail", 15), (2, "u", "fail", 19), (3, "u", "fail", 20)]
    df = spark.createDataFrame(rows, "seq bigint, userId string, flag string, t bigint")
    fail = F.col("flag") == "fail"
    pairs = sorted(r["seq"] for r in adjacent_pairs(df, "userId", "t", "seq", fail, fail, 5, ["seq"], 7).collect())
    assert pairs == [1, 2]
    # [15, 20) holds failures at 15 and 19 only; [10, 15) only one
    alerts = failure_alerts(df, "userId", "t", fail, F.col("flag") == "success", 2, 5, 7).collect()
    assert sorted(int(r["first_fail_time"].replace(tzinfo=datetime.timezone.utc).timestamp()) for r in alerts) == [15, 19]


def test_ties_in_time_order_by_seq(spark):
    rows = [(5, "u", "fail", 10), (2, "u", "success", 10), (9, "u", "fail", 11)]
    df = spark.createDataFrame(rows, "seq bigint, userId string, flag string, t bigint")
    fail = F.col("flag") == "fail"
    # order is (10, 2 success), (10, 5 fail), (11, 9 fail): one pair starting at seq 5
    got = [r["seq"] for r in adjacent_pairs(df, "userId", "t", "seq", fail, fail, 5, ["seq"]).collect()]
    assert got == [5]
