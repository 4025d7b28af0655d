"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors are turned into integers and cut into equal parts, and every part position gets a codebook
of its own. All arithmetic that decides anything is exact, so codes and codebooks don't depend on
how the rows are spread.

The nearest entry is found with pivots. A few fixed points per part position are chosen once, and
each part's distances to them are stored with it. By the triangle inequality, the difference
between the distances of a part and of an entry to one pivot is a lower bound of the distance
between part and entry. Entries are tried in the order of their bounds, and a part is done as soon
as the next bound exceeds its best exact distance.

A round is one pass over the stored rows. Each task returns sums and counts per entry, and only
their totals, whose number is fixed by the codebooks' size, reach the program that starts the jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import written
from tidewater.session import new_job_dir

#: Fixed points per part position.
PIVOTS = 4
#: Larger integers could overflow an exact squared distance.
LARGEST = 1 << 28


class Codes(NamedTuple):
    """``rows``: one per coded vector; ``codebooks``: integers by part position, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def far_apart(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """The first of ``entries``, then again and again the one farthest from all chosen before."""
    chosen = [0]
    nearest = ((entries - entries[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((entries - entries[chosen[-1]]) ** 2).sum(axis=1))
    return entries[chosen]


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - others) ** 2).sum(axis=2).astype(float))


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lower one of equals, and the squared distance."""
    bounds = np.zeros((len(parts), len(entries)))
    for own, its in zip(to_pivots.T, distances(pivots, entries)):
        np.maximum(bounds, np.abs(own[:, None] - its), out=bounds)
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-3, 0) ** 2  # rounding must not make a bound too large
    order = bounds.argsort(axis=1)
    index, best = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    open_ = np.arange(len(parts))
    for turn in range(len(entries)):
        entry = order[open_, turn]
        near = bounds[open_, entry] <= best[open_]
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        exact = ((parts[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (exact < best[open_]) | ((exact == best[open_]) & (entry < index[open_]))
        index[open_[better]], best[open_[better]] = entry[better], exact[better]
    return index, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1, width)


def _assigned(batch: pa.RecordBatch, pivots: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts, nearest entries and squared distances of a batch, for one part position after the other."""
    parts = _matrix(batch.column("parts"), codebooks.shape[2]).astype(np.int64)
    to_pivots = _matrix(batch.column("to_pivots"), pivots.shape[1])
    for at, entries in enumerate(codebooks):
        yield parts[:, at], *nearest_entries(parts[:, at], to_pivots[:, at], pivots[at], entries)


def _with_pivots(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch.column("parts"), pivots.shape[2]).astype(np.int64)
            far = np.stack([distances(parts[:, at], p) for at, p in enumerate(pivots)], axis=1).reshape(len(parts), -1)
            yield batch.append_column("to_pivots", pa.array(list(far), pa.list_(pa.float64())))

    return measured


def _sums(pivots: np.ndarray, codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per part position, entry and component, the sum over the parts nearest to it, and their number."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for at, (parts, index, _) in enumerate(_assigned(batch, pivots, codebooks)):
                np.add.at(total[at], index, parts)
                count[at] += np.bincount(index, minlength=codebooks.shape[1])[:, None]
        cells = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cells, total.ravel()[cells], count.ravel()[cells])], ["cell", "total", "n"])

    return summed


def _coder(pivots: np.ndarray, codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(index, best) for _, index, best in _assigned(batch, pivots, codebooks)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = sum(best for _, best in found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["vec_id", "carried", "code", "error"])

    return coded


def encode_vectors(
    vectors: DataFrame, column: str = "embedding", carry: Sequence[str] = (), parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> Codes:
    """Fit codebooks to ``vectors`` (vec_id and ``column``, an array of numbers) and code every vector.

    A component x counts as the integer floor(``scale`` * x). The codebooks start with the vectors
    of smallest ``vec_id``. In each of ``rounds``, every entry becomes the mean, rounded down, of
    the parts nearest to it; entries without parts stay. ``rows`` holds ``vec_id``, the columns
    ``carry``, ``code`` (one byte per part position: the entry's index) and ``error``, the sum of
    the squared distances to the entries.

    Vectors that are null or empty, or hold a null, a non-finite or a huge component (``LARGEST``
    after scaling), give no row, and neither do those of another length than the first vector's;
    that length must be a multiple of ``parts``. Null and repeated ids are allowed: each row is
    coded. With fewer than ``entries`` vectors the codebooks are smaller, and without any they are
    empty. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("an index must fit one byte: entries must lie between 1 and 256")
    spark = vectors.sparkSession
    folder = new_job_dir(spark, "vector-codes")
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("parts"),
    )
    first = [r.parts for r in whole.orderBy(F.asc_nulls_last("vec_id"), "parts").select("parts").limit(entries).collect()]
    size = len(first[0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    codebooks = np.array([v for v in first if len(v) == size], np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    pivots = np.stack([far_apart(book) for book in codebooks]) if first else codebooks
    fields = f"vec_id bigint, carried {whole.schema['carried'].dataType.simpleString()}"
    rows = whole.where(F.size("parts") == size)
    if first:
        rows = written(rows.mapInArrow(_with_pivots(pivots), f"{fields}, parts array<int>, to_pivots array<double>"), f"{folder}/parts")
    for _ in range(rounds if first else 0):
        sums = rows.mapInArrow(_sums(pivots, codebooks), "cell bigint, total bigint, n bigint")
        means = codebooks.copy()
        for cell, total, n in sums.groupBy("cell").agg(F.sum("total"), F.sum("n")).collect():
            means.ravel()[cell] = total // n
        codebooks = means
    coded = rows.mapInArrow(_coder(pivots, codebooks), f"{fields}, code binary, error bigint")
    return Codes(coded.select("vec_id", *[F.col("carried")[c].alias(c) for c in carry], "code", "error"), codebooks)
