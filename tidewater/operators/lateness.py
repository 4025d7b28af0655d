"""Watermarks of an arrival-ordered table and the late rows they drop.

With bounded out-of-orderness ``d``, the watermark in force when a row arrives is the
largest event time of the rows that arrived before it, minus ``d``. A windowed aggregate
drops a row whose window ended at or before that watermark. These batch operators compute
that rule exactly on a whole table: the running maximum over arrival order is built from
per-block maxima (see :mod:`tidewater.operators.ordered`), so the table is never sorted by
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.util import floor_div
from tidewater.operators.ordered import even_blocks, exclusive_prefix


def arrival_watermark(
    df: DataFrame,
    arrival: str,
    t_ms: str,
    delay_ms: int,
    block_rows: int | None = None,
    name: str = "watermark_ms",
) -> DataFrame:
    """Add ``name``: the largest ``t_ms`` of earlier rows (by ``arrival``) minus ``delay_ms``.

    Null for the first row. ``arrival`` is a unique bigint such as a sequence number. Blocks
    hold about ``block_rows`` rows (``ordered.BLOCK_ROWS``), whatever the steps between arrival numbers.
    """
    out = exclusive_prefix(
        df,
        keys=[],
        order=[arrival],
        block=even_blocks(df, [], [arrival], block_rows),
        aggregates={"_tw_max_before": (t_ms, "max")},
    )
    return out.withColumn(name, F.col("_tw_max_before") - F.lit(delay_ms)).drop("_tw_max_before")


def window_end_ms(t_ms: str, size_ms: int):
    """End of the epoch-aligned tumbling window of ``size_ms`` that holds ``t_ms``."""
    return floor_div(F.col(t_ms), size_ms) * F.lit(size_ms) + F.lit(size_ms)


def drop_late_rows(df: DataFrame, t_ms: str, size_ms: int, watermark_ms: str) -> DataFrame:
    """Keep rows whose window ends after the watermark in force at their arrival."""
    end = window_end_ms(t_ms, size_ms)
    return df.where(F.col(watermark_ms).isNull() | (end > F.col(watermark_ms)))


def batch_watermarks(df: DataFrame, batch: str, t_ms: str, delay_ms: int) -> DataFrame:
    """Add ``watermark_ms`` per row for arrival split into numbered micro-batches.

    The watermark before batch ``k`` is the largest ``t_ms`` in batches ``< k`` minus the
    delay (null for the first batch). The per-batch table has a row for each batch.
    """
    per_batch = df.groupBy(batch).agg(F.max(F.col(t_ms)).alias("_tw_bmax"))
    ordered = per_batch.withColumn(
        "watermark_ms",
        F.max("_tw_bmax").over(Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1))
        - F.lit(delay_ms),
    ).select(batch, "watermark_ms")
    return df.join(ordered, on=batch, how="left")
