"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Texts are split into groups by their length, then by their next bytes, again and again, until each
group is a single document or its texts have ended. Texts that end in one group are equal byte for
byte, so no digest has to be trusted.

Each pass counts the groups that the next bytes make, with partial sums before the shuffle, and
deals out the documents by them. What is in a group of its own is done. Only the rest of the
remaining texts goes on to the next pass, which looks at more bytes than the one before. So nearly
all distinct texts are moved once, and the number of passes grows with the logarithm of the
longest text. A group that holds a large share of all rows is met by a join that Spark can split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import written
from tidewater.session import new_job_dir


def exact_duplicates(docs: DataFrame, carry: Sequence[str] = (), width: int = 64, growth: int = 64) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` for each row of ``docs`` (doc_id, text), and its columns ``carry``.

    Documents with the same text are one group of ``group_size`` rows, and ``keep_id`` is the
    largest ``doc_id`` in it; ``kept`` marks that document. A null text counts as an empty one. A
    row with a null ``doc_id`` is kept only if its group has no other id. Rows that repeat a
    ``doc_id`` are returned each, and share ``kept`` if their texts are equal. Other columns are
    ignored. An empty table gives no rows.

    The first pass looks at ``width`` bytes, each later one at ``growth`` times as many.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "exact-duplicates")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"), F.octet_length(text).cast("bigint").alias("part"), text.alias("rest"))
    passes = []
    while not passes or not rows.isEmpty():
        dealt = rows.withColumn("digit", F.substring("rest", 1, width))
        groups = dealt.groupBy("part", "digit").agg(F.count("*").alias("n"), F.max("doc_id").alias("keep_id")).where("n > 1")
        # numbered before it is stored, so that a group has one number for good
        shared = written(groups.withColumn("next", F.monotonically_increasing_id()), f"{folder}/groups-{len(passes)}")
        more = F.col("next").isNotNull() & (F.octet_length("rest") > width)
        # a merge join at every size: it holds no side in memory, and Spark splits a large group
        split = dealt.join(shared.hint("merge"), ["part", "digit"], "left").select(
            "doc_id", "carried", "n", "keep_id", F.col("next").alias("part"), F.when(more, F.expr(f"substring(rest, {width + 1})")).alias("rest")
        )
        passes.append(written(split, f"{folder}/rows-{len(passes)}"))
        rows = passes[-1].where("rest is not null").select("doc_id", "carried", "part", "rest")
        width *= growth
    ended = reduce(DataFrame.unionByName, [p.where("rest is null").drop("rest", "part") for p in passes])
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return ended.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        *[F.col("carried")[c].alias(c) for c in carry],
    )
