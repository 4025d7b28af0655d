"""Skew-safe ordered computations: prefix aggregates, previous rows and range counts.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a
key that holds a third of the data would be sorted by a single core. These helpers cut each
key's order into blocks (ranges of the order column) and partition by ``(key, block)``:

1. aggregate each block (a small table, one row per key and block, with partial aggregation);
2. combine the blocks that precede each block (a window over the small table only);
3. add that summary as one *carry row* at the head of its block, and finish with an ordinary
   window inside ``(key, block)``.

The result is exact. The only full shuffle is the one into ``(key, block)``; the block table
grows with the number of keys and blocks, never with a key's skew.
Null keys are kept as keys of their own, as ``groupBy`` and ``partitionBy`` do.

Example, a running sum of ``v`` per key ``a`` with blocks of two positions::

    seq  0  1 | 2  3 | 4        block sums: 5, 7, 1; carried in: -, 5, 12
    v    2  3 | 4  3 | 1        block 1 = [carry 5] 4 3 -> sums before each row: 5, 9
                                block 2 = [carry 12] 1  -> 12

Each block is finished on its own task, and block 2 never waits for the rows of block 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.util import floor_div

_BLOCK = "_tw_block"
_CARRY = "_tw_carry"
_PAYLOAD = "_tw_payload"
_ORIGINAL = "_tw_original"

_BLOCK_AGG = {
    "sum": lambda c: F.sum(c),
    "max": lambda c: F.max(c),
    "count": lambda c: F.count(c),
}
_COMBINE = {
    "sum": lambda c: F.sum(c),
    "max": lambda c: F.max(c),
    "count": lambda c: F.sum(c),
}


#: Keys with more rows than this are cut into blocks.
BLOCK_ROWS = 1 << 17
#: Rows of a task that finishes blocks, about.
TASK_ROWS = 1 << 18


def even_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str], rows: int | None = None, most: int = 1 << 12) -> Column | None:
    """Block number per row, so that no key has many more than ``rows`` (``BLOCK_ROWS``) rows in one block.

    None if no key has more, so that nothing needs to be cut.

    A key with up to ``rows`` rows is one block. Only the larger keys are cut,
    at quantiles of ``order`` taken from a sample of their rows. So blocks stay even where a far
    value stretches the range, or where most rows share an hour or a second. The sample decides
    where the cuts lie, never what a result is.

    ``most`` bounds the number of cuts and of keys that are cut: beyond ``rows * most`` rows, blocks
    grow, and a block or an uncut key holds about one ``most``-th of all rows.
    """
    rows = rows or BLOCK_ROWS
    key = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
    counts = df.groupBy(key.alias("key")).count()
    large = counts.where(F.col("count") > rows).orderBy(F.desc("count")).limit(most).collect()
    if not large:
        return None
    total = sum(r["count"] for r in large)
    cuts = min(most, -(-total // rows))
    sampled = min(total, 32 * cuts)
    step = sampled // cuts
    is_large = key.isin([r["key"] for r in large])
    # one plain column is faster to compare than a struct
    place = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    places = df.where(is_large).sample(sampled / total, seed=1).agg(F.sort_array(F.collect_list(place)).alias("places"))
    edges = places.select(F.to_json(F.filter("places", lambda _, i: (i > 0) & (i % step == 0))).alias("json"), F.col("places")[0].alias("place"))
    found = edges.first()["json"]
    kind = edges.schema["place"].dataType.simpleString()
    edge = F.sort_array(F.from_json(F.lit(found), f"array<{kind}>"))
    # binary search for the number of edges at or before the row's place
    steps = F.array(*[F.lit(1 << b) for b in reversed(range((2 * cuts).bit_length()))])
    block = F.aggregate(steps, F.lit(0), lambda n, s: F.when(F.get(edge, n + s - 1) <= place, n + s).otherwise(n))
    return F.when(is_large, block).otherwise(F.lit(0))


def exclusive_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    aggregates: dict[str, tuple[str, str]],
) -> DataFrame:
    """Add, per row, aggregates over the rows of the same key that come strictly before it.

    ``aggregates`` maps an output name to ``(column, kind)`` with kind ``sum``, ``max`` or
    ``count`` (non-null values). Sums and maxima are null when no earlier row has a value;
    counts are 0. ``order`` must be a total order within a key (end it with a unique
    column), and ``block`` must be non-decreasing in that order (see :func:`even_blocks`).
    Without ``block``, each key is one block.
    """
    keys = list(keys)
    if block is None:
        whole = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({name: _BLOCK_AGG[kind](F.col(c)).over(whole) for name, (c, kind) in aggregates.items()})
    rows = df.withColumn(_BLOCK, block).withColumn(_CARRY, F.lit(False))
    blocks = rows.groupBy(*[F.col(k) for k in keys], F.col(_BLOCK)).agg(
        *[_BLOCK_AGG[kind](F.col(c)).alias(name) for name, (c, kind) in aggregates.items()],
        F.count(F.lit(1)).alias("_tw_rows"),
    )
    before = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # a key's first block has nothing before it and needs no carry row, so keys that fit one
    # block (rare keys) add nothing to the shuffle
    carry = (
        blocks.select(
            *keys,
            _BLOCK,
            F.sum("_tw_rows").over(before).alias("_tw_rows_before"),
            *[_COMBINE[kind](F.col(name)).over(before).alias(f"_tw_c_{name}") for name, (_, kind) in aggregates.items()],
        )
        .where(F.col("_tw_rows_before") > 0)
        .drop("_tw_rows_before")
        .withColumn(_CARRY, F.lit(True))
    )

    contrib = {}
    for name, (c, kind) in aggregates.items():
        value = F.col(c)
        if kind == "count":
            value = F.when(value.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        contrib[name] = value

    real = rows.select(
        "*", *[contrib[name].alias(f"_tw_c_{name}") for name in aggregates]
    )
    tasks = max(2, 1 + df.count() // TASK_ROWS)  # more rows take more tasks, not more memory
    both = real.unionByName(carry, allowMissingColumns=True).repartition(tasks, *keys, _BLOCK)
    within = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(F.col(_CARRY).desc(), *[F.col(o) for o in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = both
    for name, (_, kind) in aggregates.items():
        agg = _COMBINE[kind](F.col(f"_tw_c_{name}")).over(within)
        if kind == "count":
            agg = F.coalesce(agg, F.lit(0)).cast("bigint")
        out = out.withColumn(name, agg)
    return out.where(~F.col(_CARRY)).drop(_BLOCK, _CARRY, *[f"_tw_c_{n}" for n in aggregates])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    block: Column | None,
    names: Sequence[str] = ("prev",),
) -> DataFrame:
    """Add a struct of ``payload`` columns of each of the ``len(names)`` previous rows of the same key.

    The first name is the nearest row. "Previous" follows ``order`` (a total order within a key); where a
    key has no such row, the struct is null. Each block hands on its last rows. The blocks before a
    block may be short, so it takes the last rows of as many of them as there are ``names``.
    Without ``block``, each key is one block.
    """
    keys = list(keys)
    back = len(names)
    rows = df.withColumn(_PAYLOAD, F.struct(*[F.col(p) for p in payload]))
    if block is None:
        whole = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns({n: F.lag(_PAYLOAD, i + 1).over(whole) for i, n in enumerate(names)}).drop(_PAYLOAD)
    rows = rows.withColumn(_BLOCK, block).withColumn(_CARRY, F.lit(0))
    # Spark keeps only the first ranks of each task before it shuffles them
    from_end = Window.partitionBy(*keys, _BLOCK).orderBy(*[F.desc(o) for o in order])
    ends = rows.withColumn("_tw_rank", F.row_number().over(from_end)).where(F.col("_tw_rank") <= back)
    last_rows = ends.groupBy(*keys, _BLOCK).agg(F.sort_array(F.collect_list(F.struct(F.col("_tw_rank").alias("r"), F.col(_PAYLOAD).alias("p")))).alias("_tw_last"))
    earlier = Window.partitionBy(*keys).orderBy(F.desc(_BLOCK)).rowsBetween(1, back)
    carry = (
        last_rows.select(*keys, _BLOCK, F.flatten(F.collect_list("_tw_last").over(earlier)).alias("_tw_last"))
        .select(*keys, _BLOCK, F.posexplode(F.slice("_tw_last", 1, back)))
        .select(*keys, _BLOCK, (F.col("pos") + 1).alias(_CARRY), F.col("col.p").alias(_PAYLOAD))
    )
    both = rows.unionByName(carry, allowMissingColumns=True)
    within = Window.partitionBy(*keys, _BLOCK).orderBy(F.col(_CARRY).desc(), *[F.col(o) for o in order])
    found = both.withColumns({n: F.lag(_PAYLOAD, i + 1).over(within) for i, n in enumerate(names)})
    return found.where(F.col(_CARRY) == 0).drop(_BLOCK, _CARRY, _PAYLOAD)


def forward_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    span: int,
    block_size: int,
    totals: dict[str, Column],
    minima: dict[str, Column] | None = None,
) -> DataFrame:
    """Per row, the sum of each of ``totals`` over rows of the same key with ``t'`` in ``[t, t + span)``.

    ``minima`` adds the smallest value of each column over the same rows. Nulls are left out.

    ``t`` is an integer time column. Rows are blocked by ``t div block_size``; a row within
    ``span`` of its block's start is also copied into the previous block, so every range
    lies inside one block. Needs ``span <= block_size``. Copies add about
    ``span / block_size`` of the input. Sum up rows of one key and time beforehand: a block then has
    at most ``block_size`` rows of a key.
    """
    if span > block_size:
        raise ValueError("span must not exceed block_size")
    keys = list(keys)
    blk = floor_div(F.col(t), block_size)
    flags = totals | (minima or {})
    own = F.struct(blk.alias(_BLOCK), F.lit(True).alias(_ORIGINAL))
    copy = F.struct((blk - 1).alias(_BLOCK), F.lit(False).alias(_ORIGINAL))
    near = F.col(t) - blk * F.lit(block_size) < F.lit(span)
    both = df.select("*", *[v.alias(f"_tw_f_{k}") for k, v in flags.items()], F.inline(F.when(near, F.array(own, copy)).otherwise(F.array(own))))
    ahead = Window.partitionBy(*keys, _BLOCK).orderBy(F.col(t)).rangeBetween(0, span - 1)
    out = both
    for name in totals:
        out = out.withColumn(name, F.sum(F.col(f"_tw_f_{name}")).over(ahead).cast("bigint"))
    for name in minima or {}:
        out = out.withColumn(name, F.min(F.col(f"_tw_f_{name}")).over(ahead))
    return out.where(F.col(_ORIGINAL)).drop(_ORIGINAL, _BLOCK, *[f"_tw_f_{k}" for k in flags])
