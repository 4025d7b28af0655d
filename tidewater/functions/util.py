"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n: int) -> Column:
    """Integer floor division by a positive constant, exact for any bigint (never overflows)."""
    c = as_col(c).cast("bigint")
    truncated = F.call_function("div", c, F.lit(n))
    return truncated - F.when(c % F.lit(n) < 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def null_safe_sum2(a, b) -> Column:
    """``a + b`` where a null operand counts as missing; null only if both are null."""
    a, b = as_col(a).cast("bigint"), as_col(b).cast("bigint")
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )
