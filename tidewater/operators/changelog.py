"""Changelogs: a keyed running sum emitted as retractions and additions.

A key's first row emits ``(n=1, is_add=true, sum)``. A later row that changes the sum emits
``(n=1, is_add=false, old)`` and ``(n=2, is_add=true, new)``; a row that leaves it unchanged
emits nothing. Folding the changelog (last addition per key) gives the keyed total.
A plain projection has no retractions: :func:`append_changelog` tags every row as an addition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.util import null_safe_sum2
from tidewater.operators.ordered import even_blocks, exclusive_prefix


def retract_changelog(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str = "vc",
    block_rows: int | None = None,
) -> DataFrame:
    """Changelog of the running sum of ``value`` per key in ``order`` (a unique bigint such as ``seq``).

    Returns ``keys..., order, n, is_add, vc_sum``. The running sum ignores nulls and is null
    while every value so far is null. A key with more than ``block_rows`` rows (``ordered.BLOCK_ROWS``) is cut into blocks that
    are summed separately and carried forward, so no large key is processed by one task.
    """
    one = "_tw_one"
    prefixed = exclusive_prefix(
        df.withColumn(one, F.lit(1)),
        keys=list(keys),
        order=[order],
        block=even_blocks(df, keys, [order], block_rows),
        aggregates={"_tw_prev_sum": (value, "sum"), "_tw_prev_n": (one, "count")},
    )
    prev = F.col("_tw_prev_sum").cast("bigint")
    run = null_safe_sum2(prev, F.col(value))
    first = F.col("_tw_prev_n") == 0
    changed = ~run.eqNullSafe(prev)

    def entry(n, is_add, v):
        return F.struct(F.lit(n).cast("int").alias("n"), F.lit(is_add).alias("is_add"), v.cast("bigint").alias("vc_sum"))

    entries = F.when(first, F.array(entry(1, True, run))).when(
        changed, F.array(entry(1, False, prev), entry(2, True, run))
    )
    return prefixed.select(*keys, order, F.explode(entries).alias("e")).select(
        *keys, order, "e.n", "e.is_add", "e.vc_sum"
    )


def fold_changelog(changes: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Last addition per key: the state a changelog consumer ends with."""
    adds = changes.where(F.col("is_add"))
    return adds.groupBy(*keys).agg(
        F.max_by(F.col("vc_sum"), F.struct(F.col(order), F.col("n"))).alias("vc_sum")
    )


def append_changelog(df: DataFrame) -> DataFrame:
    """An insert-only result as a changelog: every row is an addition."""
    return df.select(F.lit(True).alias("is_add"), "*")
