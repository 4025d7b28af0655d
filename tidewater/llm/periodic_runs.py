"""Periodic runs: stretches of a text in which some words repeat again and again.

A run is a stretch of consecutive words in which words ``period`` places apart are equal. It holds
two periods at least and can't be extended on either side.

1. Recompression builds a grammar of a text by turns: a block of equal neighbouring symbols becomes
   one symbol with its number of repeats, then pairs of neighbours become one symbol each. Which
   symbols may begin a pair and which may end one is fixed for each turn, so pairs never overlap,
   and equal stretches are compressed alike but for a few symbols at their ends.
2. The grammar tells how far a text reads alike from two places, forwards or backwards. The
   comparison climbs to larger symbols while they agree and comes down again where they differ, so
   its steps grow with the number of turns and not with the length.
3. A run of period p covers a multiple of p, and reads alike there and p places on. So these places
   are the candidates, for every p up to half the text: n/1 + n/2 + n/3 + ... in all. Extending
   one to both sides gives the run's exact ends. Of equal stretches, the smallest period counts.

Many texts are compressed and searched at once as one numpy array, with marks between them that
equal nothing. Words are compared as they are, capital letters included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are searched together, and candidates that are extended together.
BATCH_WORDS, BATCH_PLACES = 200_000, 1_000_000


class Level(NamedTuple):
    """One turn of the compression: its symbols, and how they make those of the next turn."""

    symbols: np.ndarray
    #: For each symbol, the next turn's symbol that covers it.
    above: np.ndarray
    #: For each symbol of the next turn, its first one here; one more marks the end.
    below: np.ndarray
    blocks: bool


def _grouped(symbols: np.ndarray, joined: np.ndarray, blocks: bool, fresh: int) -> tuple[Level, np.ndarray]:
    """Compress ``symbols`` where ``joined`` says that one belongs with the one before it."""
    below = np.flatnonzero(np.append(~joined, True))
    sizes = np.diff(below)
    above = np.repeat(np.arange(len(sizes)), sizes)
    shorter = symbols[below[:-1]].copy()
    long = np.flatnonzero(sizes > 1)
    other = sizes[long] if blocks else symbols[below[long] + 1]
    names = pd.factorize(shorter[long] << 32 | other)[0]
    shorter[long] = fresh + names
    return Level(symbols, above, below, blocks), shorter


def recompress(words: np.ndarray, marks: int) -> list[Level]:
    """Compress ``words`` by turns until a symbol or none is left between two marks.

    ``words`` begins and ends with a mark. There are ``marks`` of them, numbered from 0, and all
    other numbers are larger.
    """
    levels, symbols = [], words.astype(np.int64)
    draw = np.random.default_rng(7)
    while len(symbols) > 2 * marks - 1 or not levels:
        for blocks in (True, False):
            fresh = int(symbols.max()) + 1
            if blocks:
                joined = np.append(False, symbols[1:] == symbols[:-1])
            else:
                begins = draw.random(fresh) < 0.5
                inner = symbols >= marks
                joined = np.append(False, (begins[symbols] & inner)[:-1] & (~begins[symbols] & inner)[1:])
            level, symbols = _grouped(symbols, joined, blocks, fresh)
            levels.append(level)
    return levels


def alike(levels: list[Level], i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """Number of equal words from places ``i`` and ``j`` on, themselves included; backwards if ``step`` is -1.

    Both places of a pair differ, and no stretch passes a mark.
    """
    at, to = i.astype(np.int64), j.astype(np.int64)

    def edge(level: Level, place: np.ndarray) -> np.ndarray:
        """Symbols from ``place`` to the far end of what the next turn makes of it, itself included."""
        over = level.above[place]
        return level.below[over + 1] - place if step > 0 else place - level.below[over] + 1

    def advance(level: Level, which: np.ndarray) -> np.ndarray:
        """Pass what is equal at this level; tells which pairs had equal symbols."""
        equal = level.symbols[at[which]] == level.symbols[to[which]]
        moved = which[equal]
        jump = np.minimum(edge(level, at[moved]), edge(level, to[moved])) if level.blocks else 1
        at[moved] += step * jump
        to[moved] += step * jump
        return equal

    def begins(level: Level, place: np.ndarray) -> np.ndarray:
        over = level.above[place]
        return place == (level.below[over] if step > 0 else level.below[over + 1] - 1)

    open_, left = np.arange(len(at)), []
    for level in levels:  # up, while the texts agree so far
        apart = ~(begins(level, at[open_]) & begins(level, to[open_]))
        equal = np.ones(len(open_), bool)
        equal[apart] = advance(level, open_[apart])
        # behind an equal symbol, both places begin one of the next turn, unless blocks differ in length
        up = equal & begins(level, at[open_]) & begins(level, to[open_])
        left.append(open_[~up])
        open_ = open_[up]
        at[open_], to[open_] = level.above[at[open_]], level.above[to[open_]]
    down = open_
    for level, joins in zip(reversed(levels), reversed(left)):
        for place in (at, to):
            place[down] = level.below[place[down]] if step > 0 else level.below[place[down] + 1] - 1
        advance(level, down)
        down = np.concatenate([down, joins])
    return (at - i) * step


def _candidates(sizes: np.ndarray, first: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try, in parts of bounded size, for texts that begin at ``first``."""
    most = int(sizes.max(initial=0)) // 2
    order = np.argsort(-sizes)
    sizes, first = sizes[order], first[order]
    places, periods, held = [], [], 0
    for period in range(1, most + 1):
        grid = max(period, shortest - period)  # a run has so many places that read alike ``period`` on
        texts = int(np.searchsorted(-sizes, -max(shortest, 2 * period), side="right"))
        count = (sizes[:texts] - period - 1) // grid + 1
        total = int(count.sum())
        place = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
        places.append(np.repeat(first[:texts], count) + place * grid)
        periods.append(np.full(total, period))
        held += total
        if held > BATCH_PLACES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[bytes]], shortest: int = 12) -> list[np.ndarray]:
    """For each list of words, its runs of ``shortest`` words or more: rows ``start, length, period``, sorted."""
    sizes = np.array([len(t) for t in texts], np.int64)
    marks = len(texts) + 1
    first = np.cumsum(sizes + 1) - sizes  # a mark before each text
    words = np.empty(int(sizes.sum()) + marks, np.int64)
    words[first - 1], words[-1] = np.arange(marks - 1), marks - 1
    inside = np.ones(len(words), bool)
    inside[first - 1] = inside[-1] = False
    words[inside] = marks + pd.factorize(np.array([w for t in texts for w in t], object))[0]
    levels = recompress(words, marks)
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _candidates(sizes, first, shortest):
        same = words[place] == words[place + period]
        place, period = place[same], period[same]
        start = place - alike(levels, place - 1, place + period - 1, -1)
        end = place + period + alike(levels, place, place + period, 1)
        long = end - start >= np.maximum(shortest, 2 * period)
        found.append(np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)  # sorted, so that the smallest period of a stretch comes first
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    own = np.searchsorted(first, runs[:, 0], side="right") - 1
    rows = np.stack([runs[:, 0] - first[own], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return np.split(rows, np.searchsorted(own, np.arange(1, len(texts)))) if texts else []


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that any run holds behind its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [w for w, inside in zip(words, accumulate(change.tolist())) if not inside]


def _searcher(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, begin, held = [], 0, 0
            for row in range(batch.num_rows):
                texts.append((batch.column(1)[row].as_py() or "").encode("utf-8", "replace").split())
                held += len(texts[-1])
                if held < BATCH_WORDS and row < batch.num_rows - 1:
                    continue
                found = find_runs(texts, shortest)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                parts = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], fields=list(kind.value_type))
                collapsed = [b" ".join(without_repeats(t, r)).decode() for t, r in zip(texts, found)]
                columns = [batch.column(0).slice(begin, len(texts)), pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), parts, type=kind), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])
                texts, begin, held = [], row + 1, 0

    return searched


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs`` (doc_id, text).

    ``runs`` lists the runs of ``shortest`` words or more in order: ``start`` (word number, from
    0), ``length`` in words, and ``period``, the smallest that fits. ``collapsed`` is the text's
    words joined by spaces, each run cut down to its first period.

    Words are what space, tab, line feed, vertical tab, form feed and carriage return leave. Null
    and empty texts have no words and no runs. Each row is taken by itself, so repeated ids don't
    matter. Other columns are ignored. An empty table gives no rows. A text must fit in memory.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(_searcher(shortest), "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
