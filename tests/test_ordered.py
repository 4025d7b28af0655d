"""Block-split ordered operators equal a plain per-key window, whatever the block size or skew."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.functions.util import floor_div
from tidewater.operators.ordered import even_blocks, exclusive_prefix, forward_range_sums, with_previous


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    data = []
    for seq in range(3000):
        # one hot key with about a third of the rows, a null key, and many small keys
        k = "hot" if rng.random() < 0.34 else (None if rng.random() < 0.05 else f"k{rng.randrange(40)}")
        t = seq // 3 + rng.randrange(-50, 50)
        v = None if rng.random() < 0.1 else rng.randrange(-5, 100)
        data.append((seq, k, t, v))
    return spark.createDataFrame(data, "seq bigint, k string, t bigint, v int")


@pytest.mark.parametrize("block", [1, 7, 100, 100000])
def test_exclusive_prefix(skewed, block):
    got = exclusive_prefix(
        skewed, ["k"], ["seq"], floor_div("seq", block), {"s": ("v", "sum"), "m": ("v", "max"), "c": ("v", "count")}
    )
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.select(
        "*", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"), F.coalesce(F.count("v").over(w), F.lit(0)).alias("c")
    )
    cols = ["seq", "k", "t", "v", "s", "m", "c"]
    assert Counter(map(tuple, got.select(cols).collect())) == Counter(map(tuple, want.select(cols).collect()))


def test_global_prefix_without_keys(skewed):
    got = exclusive_prefix(skewed, [], ["seq"], floor_div("seq", 64), {"m": ("t", "max")})
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.select("seq", F.max("t").over(w).alias("m"))
    assert Counter(map(tuple, got.select("seq", "m").collect())) == Counter(map(tuple, want.collect()))


@pytest.mark.parametrize("block", [1, 13, 500])
def test_with_previous(skewed, block):
    got = with_previous(skewed, ["k"], ["t", "seq"], ["seq", "v"], floor_div("t", block))
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = skewed.select("seq", F.lag("seq").over(w).alias("pseq"), F.lag("v").over(w).alias("pv"))
    assert Counter(map(tuple, got.select("seq", "prev.seq", "prev.v").collect())) == Counter(map(tuple, want.collect()))


@pytest.mark.parametrize("block", [5, 9, 64])
def test_forward_range_sums(skewed, block):
    pos = F.col("v") > 50
    got = forward_range_sums(skewed, ["k"], "t", 5, block, {"n": F.when(pos, 1).otherwise(0)})
    w = Window.partitionBy("k").orderBy("t").rangeBetween(0, 4)
    want = skewed.select("seq", F.sum(F.when(pos, 1).otherwise(0)).over(w).cast("bigint").alias("n"))
    assert Counter(map(tuple, got.select("seq", "n").collect())) == Counter(map(tuple, want.collect()))


def test_range_wider_than_block_is_refused(skewed):
    with pytest.raises(ValueError):
        forward_range_sums(skewed, ["k"], "t", 10, 5, {"n": F.lit(1)})


@pytest.mark.parametrize("rows", [1, 40, 300, None])
def test_several_previous_rows_over_short_blocks(skewed, rows):
    names = ["p1", "p2", "p3"]
    got = with_previous(skewed, ["k"], ["t", "seq"], ["seq"], even_blocks(skewed, ["k"], ["t", "seq"], rows), names)
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = skewed.select("seq", *[F.lag("seq", i).over(w) for i in (1, 2, 3)])
    assert Counter(map(tuple, got.select("seq", *[f"{n}.seq" for n in names]).collect())) == Counter(map(tuple, want.collect()))


def block_sizes(df, keys, order, rows):
    block = even_blocks(df, keys, order, rows).alias("block")
    return [r["count"] for r in df.groupBy(*keys, block).count().collect()]


def test_blocks_stay_even_with_a_far_value_a_hot_hour_and_a_hot_second(spark):
    ids = spark.range(20_000)
    far = ids.select(F.when(F.col("id") == 7, F.lit(1 << 62)).otherwise(F.col("id")).alias("seq"))
    assert max(block_sizes(far, [], ["seq"], 1000)) < 2500
    hour = ids.select(F.lit("k").alias("k"), F.when(F.col("id") < 900, F.col("id") * 3600).otherwise(F.col("id") % 3600).alias("t"), "id")
    assert max(block_sizes(hour, ["k"], ["t", "id"], 1000)) < 2500
    second = ids.select(F.when(F.col("id") % 50 == 0, F.lit("rare")).alias("k"), F.lit(5).alias("t"), "id")
    sizes = block_sizes(second, ["k"], ["t", "id"], 1000)
    assert max(sizes) < 2500 and 400 in sizes  # the rare key stays whole
    assert even_blocks(second, ["k"], ["t", "id"]) is None and even_blocks(ids.limit(0), [], ["id"]) is None


def test_more_rows_take_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr("tidewater.operators.ordered.TASK_ROWS", 100)
    df = spark.range(1000).selectExpr("id AS seq", "'a' AS k", "1 AS v")
    out = exclusive_prefix(df, ["k"], ["seq"], floor_div("seq", 50), {"n": ("v", "count")})
    assert all(r["n"] == r["seq"] for r in out.collect())
    out.explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
