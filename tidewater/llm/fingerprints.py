"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests.

A sketch has three tables of cells. A digest is added to one cell of each table; a cell keeps how
many digests it has, and the exclusive or of them and of their checksums. Subtracting one text's
sketch from another's cancels what they share. A cell with one digest left gives that digest away,
which frees other cells in turn: peeling recovers the digests that only one text has. If it stops
before all cells are empty, the digests are dealt to small parts that are peeled apart; those that
still can't be peeled are compared digest by digest. The likeness of two texts is the share of
their paragraphs that both have.

A paragraph is a line with something other than white space. Everything is built from SQL
functions and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLES = 3
#: Cells of each table in a fingerprint. Some thirty differing paragraphs can be peeled from it.
CELLS = 16
#: A larger sketch is made of parts with about so many digests each, which are peeled apart.
_PART = 8
_ROUNDS = 12


def paragraph_digests(text: str) -> Column:
    """Distinct 64-bit digests of the paragraphs of column ``text``; none for a null text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"\S"))
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _placed(key: Column, cells: int, attempt: int) -> list[Column]:
    """The digest's cell in each table, counted over all tables."""
    return [(F.pmod(F.xxhash64(key, F.lit(TABLES * attempt + t)), F.lit(cells)) + t * cells).cast("int").alias(f"at{t}") for t in range(TABLES)]


def _check(key: Column) -> Column:
    return F.hash(key, F.lit(1))


def _hits(item: Column, place: Column) -> Column:
    return reduce(lambda a, b: a | b, [item[f"at{t}"] == place for t in range(TABLES)])


def _changed(cell: Column, item: Column, count: Column) -> Column:
    return F.struct(count.cast("int").alias("n"), cell["key"].bitwiseXOR(item["key"]).alias("key"), cell["sum"].bitwiseXOR(item["sum"]).alias("sum"))


def sketch(digests: Column, cells: int = CELLS, attempt: int = 0) -> Column:
    """Cells ``(n, key, sum)`` of all tables for an array of digests."""
    items = F.transform(digests, lambda k: F.struct(k.alias("key"), _check(k).alias("sum"), *_placed(k, cells, attempt)))
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("key"), F.lit(0).alias("sum"))

    def fill(items: Column) -> Column:
        places = F.sequence(F.lit(0), F.lit(TABLES * cells - 1))
        return F.transform(places, lambda p: F.aggregate(items, empty, lambda c, i: F.when(_hits(i, p), _changed(c, i, c["n"] + 1)).otherwise(c)))

    return _bind(items, fill)


def peel(own: Column, other: Column, cells: int = CELLS, attempt: int = 0) -> Column:
    """Digests that ``own`` alone and ``other`` alone has, as ``left`` and ``right``; null on failure."""
    rest = F.zip_with(own, other, lambda a, b: _changed(a, b, a["n"] - b["n"]))
    none = F.array().cast("array<bigint>")

    def step(state: Column, _: Column) -> Column:
        pure = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_check(c["key"]) == c["sum"]))
        found = F.transform(
            F.array_distinct(pure),
            lambda c: F.struct(*[c[f].alias(f) for f in ("n", "key", "sum")], *_placed(c["key"], cells, attempt)),
        )

        def take(found: Column) -> Column:
            without = lambda c, i: _changed(c, i, c["n"] - i["n"])
            less = F.transform(
                state["cells"], lambda c, p: F.aggregate(found, c, lambda c, i: F.when(_hits(i, p), without(c, i)).otherwise(c))
            )
            keys = lambda n: F.transform(F.filter(found, lambda i: i["n"] == n), lambda i: i["key"])
            left, right = F.concat(state["left"], keys(1)), F.concat(state["right"], keys(-1))
            after = F.struct(less.alias("cells"), left.alias("left"), right.alias("right"))
            return F.when(F.size(found) == 0, state).otherwise(after)

        return _bind(found, take)

    start = F.struct(rest.alias("cells"), none.alias("left"), none.alias("right"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step)
    done = lambda e: F.forall(e["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0) & (c["sum"] == 0))
    return _bind(end, lambda e: F.when(done(e), F.struct(e["left"], e["right"])))


def _peel_in_parts(own: Column, other: Column) -> Column:
    """As ``peel``, from digests, with a sketch that grows with their number; it never fails.

    Digests are dealt to parts by hash, equal ones to the same part, and each part has its own
    tables, so that a text of any length is peeled in small steps. A part that can't be peeled is
    tried once more with larger tables, and then its digests are compared themselves.
    """
    parts = F.ceil((F.size(own) + F.size(other)) / _PART).cast("int")
    mine = lambda digests, part: F.filter(digests, lambda k: F.pmod(F.xxhash64(k, F.lit(-1)), parts) == part)

    def difference(pair: Column) -> Column:
        a, b = pair["own"], pair["other"]
        tried = [peel(sketch(a, cells, n), sketch(b, cells, n), cells, n) for n, cells in ((1, CELLS), (2, 4 * CELLS))]
        return F.coalesce(*tried, F.struct(F.array_except(a, b).alias("left"), F.array_except(b, a).alias("right")))

    peeled = F.transform(
        F.sequence(F.lit(0), F.greatest(parts - 1, F.lit(0))),
        lambda p: _bind(F.struct(mine(own, p).alias("own"), mine(other, p).alias("other")), difference),
    )
    return _bind(peeled, lambda all_: F.struct(*[F.flatten(F.transform(all_, lambda d: d[side])).alias(side) for side in ("left", "right")]))


def as_text(cells: Column) -> Column:
    """A sketch as one string; equal digests give equal strings."""
    digits = lambda value, n: F.lpad(F.hex(value), n, "0")
    parts = F.transform(cells, lambda c: F.concat(digits(c["n"], 4), digits(c["key"], 16), digits(c["sum"], 16).substr(9, 8)))
    return F.base64(F.unhex(F.array_join(parts, "")))


def compare_texts(frame: DataFrame, texts: Sequence[str], pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``frame`` with a fingerprint of each text column, and the difference and likeness of pairs.

    A text column ``t`` gets ``t_fingerprint``. A pair ``name: (a, b)`` gets ``name``, the share of
    paragraphs that ``a`` and ``b`` both have among those that either has, from 0 to 1, and
    ``name_difference`` with the digests that only ``a`` (``left``) and only ``b`` (``right``) has.

    Paragraphs count once however often a text repeats them. Null and empty texts have no
    paragraphs and equal fingerprints; two texts without paragraphs have likeness 1. Difference and
    likeness are exact for texts of any length. Other columns and repeated rows are kept.
    """
    out = frame.withColumns({f"_{t}_digests": paragraph_digests(t) for t in texts})
    out = out.withColumns({f"_{t}_sketch": sketch(F.col(f"_{t}_digests")) for t in texts})
    for name, (a, b) in pairs.items():
        own, other = F.col(f"_{a}_digests"), F.col(f"_{b}_digests")
        out = out.withColumn(f"{name}_difference", F.coalesce(peel(F.col(f"_{a}_sketch"), F.col(f"_{b}_sketch")), _peel_in_parts(own, other)))
    total = {name: F.size(f"_{a}_digests") + F.size(f"_{b}_digests") for name, (a, b) in pairs.items()}
    apart = {name: F.size(F.col(f"{name}_difference")["left"]) + F.size(F.col(f"{name}_difference")["right"]) for name in pairs}
    alike = {name: F.when(total[name] == 0, 1.0).otherwise((total[name] - apart[name]) / (total[name] + apart[name])) for name in pairs}
    out = out.withColumns({**alike, **{f"{t}_fingerprint": as_text(F.col(f"_{t}_sketch")) for t in texts}})
    return out.drop(*[f"_{t}_{part}" for t in texts for part in ("digests", "sketch")])
