"""Quality rules for texts, and robust outliers of their statistics.

The fixed rules reject texts that are very short or repeat themselves. The others are judged by
how their statistics lie among those of their own language and source: the center and covariance
of each such stratum come from its most compact part (minimum covariance determinant), so that
junk does not widen what counts as usual, and a text far from the center by Mahalanobis distance
is rejected. Everything is built from SQL functions and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import cut_lineage

_SPACES = " \t\n\x0b\f\r"
_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Transformed statistics, each with the standard deviation that is assumed before any text of a
#: stratum is seen. The assumption weighs as much as ``_PRIOR_ROWS`` texts, so it settles small
#: strata and statistics that never vary, and fades in large ones.
STATISTICS: dict[str, tuple[str, float]] = {
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.1),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.1),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.25),
}
_PRIOR_ROWS = 30
#: Squared distance within which 97.5 % of normally distributed texts lie (chi-squared, four degrees).
_USUAL = 11.14


def _pairs_hashed(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places on; shorter by ``step``."""
    size = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, size), F.slice(hashes, step + 1, size), lambda a, b: F.xxhash64(a, b))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each whole text; a null text counts as an empty one.

    * ``n_words``, ``word_chars``: words and the characters in them;
    * ``n_symbols``: characters of ``SYMBOLS``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in runs of eight words that the text has twice or more.

    Columns of these names that are already there are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    counted = docs.withColumns(
        {
            "_hashes": F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w)),
            "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
            "word_chars": F.length(F.translate(text, _SPACES, "")).cast("bigint"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        }
    )
    for step in (1, 2, 4):  # hashes of 2, 4 and at last 8 words
        counted = counted.withColumn("_runs", _pairs_hashed(F.col("_hashes" if step == 1 else "_runs"), step))
    # equal runs are neighbours once sorted; texts without any are spared the sort
    placed = F.array_sort(F.transform("_runs", lambda run, place: F.struct(run.alias("run"), place.alias("place"))))
    counted = counted.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))

    def repeated(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get("_sorted", i + 1)["run"] == x["run"], F.lit(False))

    counted = counted.withColumn("_places", F.array_sort(F.transform(F.filter("_sorted", repeated), lambda x: x["place"])))
    covered = F.zip_with("_places", F.slice("_places", 2, F.greatest(F.size("_places"), F.lit(0))), lambda a, b: F.least(F.lit(WINDOW), b - a))
    return counted.withColumns(
        {
            "n_words": F.size("_hashes").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n), F.lit(0).cast("bigint")),
        }
    ).drop("_hashes", "_lines", "_runs", "_sorted", "_places")


def _estimate(rows: DataFrame, strata: Sequence[str], scale: Column | float = 1.0) -> DataFrame:
    """Center ``m_i`` and Cholesky factor ``l_i_j`` of the covariance of ``x_i`` per stratum."""
    n = len(STATISTICS)
    pairs = [(i, j) for j, i in combinations_with_replacement(range(n), 2)]
    found = rows.groupBy(*strata).agg(
        F.count("*").alias("n"), *[F.avg(f"x_{i}").alias(f"m_{i}") for i in range(n)], *[F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i, j in pairs]
    )
    prior = [deviation for _, deviation in STATISTICS.values()]
    for i, j in pairs:
        assumed = prior[i] ** 2 * _PRIOR_ROWS if i == j else 0.0
        found = found.withColumn(f"c_{i}_{j}", (F.col("n") * F.col(f"c_{i}_{j}") * scale + assumed) / (F.col("n") + _PRIOR_ROWS))
    for i, j in sorted(pairs, key=lambda p: (p[1], p[0])):
        rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        found = found.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    spread = sum((F.log(f"l_{i}_{i}") for i in range(n)), F.lit(0.0))  # half the logarithm of the determinant
    return found.withColumn("spread", spread).drop("n", *[f"c_{i}_{j}" for i, j in pairs])


def _distances(rows: DataFrame, estimate: DataFrame, strata: Sequence[str]) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance ``d2`` to their stratum's estimate."""
    near = estimate.select(*[F.col(s).alias(f"_{s}") for s in strata], *[c for c in estimate.columns if c not in strata])
    same = [F.col(s).eqNullSafe(F.col(f"_{s}")) for s in strata]
    out, total = rows.join(near, same), F.lit(0.0)
    for i in range(len(STATISTICS)):
        rest = F.col(f"x_{i}") - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
        total += F.col(f"z_{i}") * F.col(f"z_{i}")
    return out.select(*rows.columns, total.alias("d2"))


def _matching(rows: DataFrame, found: DataFrame, strata: Sequence[str]) -> DataFrame:
    """``rows`` with the other columns of ``found``, which has one row per stratum."""
    others = [c for c in found.columns if c not in strata]
    keyed = found.select(*[F.col(s).alias(f"_{s}") for s in strata], *others)
    return rows.join(keyed, [F.col(s).eqNullSafe(F.col(f"_{s}")) for s in strata]).select(*rows.columns, *others)


def _started(rows: DataFrame, strata: Sequence[str]) -> DataFrame:
    """The rows that each start of the search begins with, numbered by ``start``.

    These are all rows, those near the median in every statistic, and for each statistic those up
    to its median: junk that lies together is missing from one of them at least.
    """
    n = range(len(STATISTICS))
    quartiles = rows.groupBy(*strata).agg(*[F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i in n])
    width = [F.greatest(F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0], F.lit(deviation)) for i, (_, deviation) in enumerate(STATISTICS.values())]
    central = F.lit(True)
    for i in n:
        central &= F.abs(F.col(f"x_{i}") - F.col(f"q_{i}")[1]) <= width[i]
    chosen = [F.lit(True), central, *[F.col(f"x_{i}") <= F.col(f"q_{i}")[1] for i in n]]
    starts = F.array(*[F.when(c, F.lit(k)) for k, c in enumerate(chosen)])
    return _matching(rows, quartiles, strata).select(*rows.columns, F.explode(starts).alias("start")).where("start is not null")


def _concentrated(rows: DataFrame, estimate: DataFrame, strata: Sequence[str], core: float) -> DataFrame:
    """The estimate from the share ``core`` of rows that lie closest to ``estimate``."""
    measured = _distances(rows, estimate, strata)
    edge = measured.groupBy(*strata).agg(F.percentile_approx("d2", core, 1000).alias("edge"))
    return _estimate(_matching(measured, edge, strata).where("d2 <= edge"), strata, 1 / core).transform(cut_lineage)


def _most_compact(rows: DataFrame, strata: Sequence[str], core: float, steps: int) -> DataFrame:
    """Estimate per stratum from the share ``core`` of rows whose covariance has the least determinant."""
    tried = [*strata, "start"]
    estimate = _estimate(_started(rows, strata), tried)
    every = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(len(STATISTICS) + 1))))
    for _ in range(2):
        estimate = _concentrated(every, estimate, tried, core)
    columns = [c for c in estimate.columns if c not in tried]
    best = estimate.groupBy(*strata).agg(F.min_by(F.struct(*columns), F.struct("spread", "start")).alias("best")).select(*strata, "best.*")
    for _ in range(steps):
        closer = _concentrated(rows, best, strata, core)
        before = best.select(*strata, F.col("spread").alias("before"))
        falling = not _matching(closer, before, strata).where("spread < before - 0.001").isEmpty()
        best = closer
        if not falling:
            break
    return best


def reject_outliers(
    docs: DataFrame, strata: Sequence[str] = ("lang", "source"), core: float = 0.5, steps: int = 10, limit: float = 40.0
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of their words in repeated
    runs. The others are kept if their squared ``distance`` is at most ``limit``. Per stratum, the
    search for the most compact share ``core`` of texts has several starts. Each concentration step
    takes the estimate anew from the texts that lie closest; the start with the least determinant
    goes on until it is stable, for ``steps`` steps at most. The final estimate is that of all
    texts at a usual distance from it.

    Null and empty texts fail the fixed rules and have a null distance. Rows with a null language
    or source form strata of their own. ``docs`` needs ``doc_id``, ``text`` and the strata; other
    columns are ignored, repeated rows are kept, and an empty table gives no rows.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats = text_statistics(docs.select("doc_id", "text", *strata)).select("doc_id", *strata, *counts)
    stats = stats.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).transform(cut_lineage)
    usable = stats.where("not base_failed").withColumns({f"x_{i}": F.expr(rule) for i, (rule, _) in enumerate(STATISTICS.values())})
    compact = _most_compact(usable, strata, core, steps)
    estimate = _estimate(_distances(usable, compact, strata).where(f"d2 <= {_USUAL}"), strata).transform(cut_lineage)
    judged = _distances(usable, estimate, strata).select("doc_id", *counts, "base_failed", F.sqrt("d2").alias("distance"), (F.col("d2") <= limit).alias("kept"))
    failed = stats.where("base_failed").select("doc_id", *counts, "base_failed", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(failed)
