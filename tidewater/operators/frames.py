"""Row frames: aggregates over a row and its predecessor in event-time order.

``ROWS BETWEEN 1 PRECEDING AND CURRENT ROW`` per key, computed with
:func:`tidewater.operators.ordered.with_previous`, so a hot key is split into blocks
instead of being sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.util import floor_div, null_safe_sum2
from tidewater.operators.ordered import even_blocks, with_previous


def previous_row_frame(
    df: DataFrame,
    key: str,
    order: list[str],
    t_seconds: str,
    value: str = "vc",
    block_seconds: int | None = None,
) -> DataFrame:
    """Add ``cnt`` (non-null values) and ``vc_sum`` over each row and the previous row of its key.

    ``order`` is the total order within a key, led by the integer time ``t_seconds``
    (e.g. ``[t_seconds, "seq"]``). A key's first row has only itself. ``vc_sum`` is bigint
    and null when both values are null. A key with very many rows is worked on in blocks of about
    equal size, or in time blocks of ``block_seconds`` if given.
    """
    framed = with_previous(
        df,
        keys=[key],
        order=order,
        payload=[value],
        block=floor_div(t_seconds, block_seconds) if block_seconds else even_blocks(df, [key], order),
    )
    prev_v = F.col("prev").getField(value)
    cur_v = F.col(value)
    return framed.withColumn(
        "cnt",
        (F.when(cur_v.isNotNull(), 1).otherwise(0) + F.when(prev_v.isNotNull(), 1).otherwise(0)).cast("bigint"),
    ).withColumn("vc_sum", null_safe_sum2(cur_v, prev_v)).drop("prev")
