"""Earlier holders of word runs that many documents have, searched without leaving any out.

Such runs mostly stand in stretches that documents copied from each other. A document's crowded runs
are parted into stretches where they are too far apart to be in one passage. Equal stretches are
searched for once, and of those that hold them only the earliest document counts.

Each stretch is compared with all others: both sides are cut into blocks, and a task takes one block
of each. Of the stretches that agree with one in the same places, the earliest is kept. So what is
moved on stays small, though the comparisons grow with the square of the different stretches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared_runs import SHORT, differs, spread
from tidewater.llm.word_hashes import mix

#: A crowded run within a stretch: half its hash, and its distance from the first one.
RUN = np.dtype([("hash", "u4"), ("at", "u4")])
#: Bytes of runs in a block of holders, and the fewest blocks of stretches searched for.
_BLOCK_BYTES, _FEWEST = 32_000_000, 6
#: Shared runs compared at once: of several stretches together, and of a single one that has more.
_TOGETHER, _AT_ONCE = 100_000, 2_000_000


def stretches(runs: np.ndarray, reach: int) -> list[tuple[int, int, int, int, bytes]]:
    """``doc, start, end, signature, runs`` of each stretch of crowded ``runs`` (SHORT_RUN) less than ``reach`` words apart."""
    runs = runs[np.lexsort((runs["place"], runs["doc"]))]
    runs = runs[differs(runs["doc"], runs["place"])]
    cuts = np.flatnonzero(differs(runs["doc"]) | (np.diff(runs["place"], prepend=runs["place"][:1]) >= reach))
    sizes = np.diff(np.append(cuts, len(runs)))
    out = np.zeros(len(runs), RUN)
    out["hash"], out["at"] = runs["hash"] & np.uint64(0xFFFFFFFF), runs["place"] - np.repeat(runs["place"][cuts], sizes)
    signed = np.add.reduceat(mix(mix(out["at"].astype("u8") + np.uint64(1)) ^ runs["hash"]), cuts).view("i8") if len(cuts) else cuts
    ends = cuts + sizes
    columns = runs["doc"][cuts], runs["place"][cuts], runs["place"][ends - 1] + SHORT, signed
    return [(*row, out[a:b].tobytes()) for *row, a, b in zip(*(c.tolist() for c in (*columns, cuts, ends)))]


class Holders(NamedTuple):
    """Runs of many stretches, numbered from that of the earliest document, in order of hash and number."""

    keys: np.ndarray  # hash and number of the stretch, once each
    first: np.ndarray  # where its places begin
    count: np.ndarray
    places: np.ndarray


def holders(stretches: list[bytes]) -> Holders:
    runs = np.frombuffer(b"".join(stretches), RUN)
    keys = runs["hash"].astype("u8") << np.uint64(32)
    keys |= np.repeat(np.arange(len(stretches), dtype=np.uint32), [len(s) // RUN.itemsize for s in stretches])
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], runs["at"][order]
    first = np.flatnonzero(differs(keys)).astype(np.int32)
    return Holders(keys[first], first, np.diff(first, append=np.int32(len(keys))), places)


class Asked(NamedTuple):
    """Runs of the stretches that are searched for, one stretch behind the other."""

    owner: np.ndarray  # number of the stretch
    at: np.ndarray
    turn: np.ndarray  # how often the stretch has the same run before
    low: np.ndarray  # the first of its holders, and how many there are
    sizes: np.ndarray


def partners(stretches: list[bytes], held: Holders, since: np.ndarray, until: np.ndarray, drift: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each of ``stretches``, numbers below its ``until`` of those that share runs with it in order, with the places in both.

    Places are in order while their distance changes by ``drift`` at most. A stretch is left out if
    another has as many of the runs between its first and its last, and is earlier or below ``since``.
    """
    runs, count = np.frombuffer(b"".join(stretches), RUN), np.array([len(s) // RUN.itemsize for s in stretches], np.int64)
    owner, hashes = np.repeat(np.arange(len(count)), count), runs["hash"].astype("u8") << np.uint64(32)
    order = np.lexsort((hashes, owner))
    begin = np.flatnonzero(differs(owner[order], hashes[order]))
    turn = np.zeros(len(runs), np.int64)
    turn[order] = np.arange(len(runs)) - np.repeat(begin, np.diff(np.append(begin, len(runs))))
    until, at = until.astype("u8"), runs["at"].astype(np.int64)
    low = np.searchsorted(held.keys, hashes)
    sizes = np.searchsorted(held.keys, hashes | until[owner]) - low
    total = np.bincount(owner, sizes, len(count)).astype(np.int64)
    behind, first = np.cumsum(total), np.append(0, np.cumsum(count))
    cuts = np.flatnonzero(differs((behind - total) // _TOGETHER, behind // _TOGETHER)).tolist()
    for a, b in pairwise([*cuts, len(count)]):  # many stretches with few holders, or one with many
        own, most = slice(first[a], first[b]), int(until[a:b].max())
        step = max(1, most * _AT_ONCE // max(int(total[a:b].sum()), 1))
        since_low = low[own]
        for number in range(0, most, step):
            high = np.searchsorted(held.keys, hashes[own] | np.minimum(until[owner[own]], np.uint64(number + step)))
            yield from _in_order(Asked(owner[own], at[own], turn[own], since_low, high - since_low), held, since, drift)
            since_low = high


def _in_order(asked: Asked, held: Holders, since: np.ndarray, drift: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``partners`` among the given holders of each run."""
    at, key, mine = asked.at, spread(asked.low, asked.sizes), np.repeat(np.arange(len(asked.at), dtype=np.int32), asked.sizes)
    pair = asked.owner[mine].astype("u8") << np.uint64(32) | held.keys[key] & np.uint64(0xFFFFFFFF)
    # one run in common is no passage: counted by a hash of both stretches, nearly all such pairs go before the rest is sorted
    slot = (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(62 - len(pair).bit_length())).view("i8")
    several = np.flatnonzero(np.bincount(slot)[slot] > 1) if len(slot) else slot
    if not len(several):
        return
    key, mine, pair = key[several], mine[several], pair[several]
    # where one side has a run more often than the other, it goes through the other's places again
    apart = held.places[held.first[key] + asked.turn[mine] % held.count[key]] - at[mine]
    order = np.lexsort((apart, pair))
    pair, apart, mine = pair[order], apart[order], mine[order]
    begin = np.flatnonzero(differs(pair) | (np.diff(apart, prepend=apart[:1]) > drift))
    count = np.diff(np.append(begin, len(pair)))
    first, last = np.minimum.reduceat(mine, begin), np.maximum.reduceat(mine, begin)
    number, owner = (pair[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64), asked.owner[first]
    every = np.flatnonzero(at[last] - at[first] >= SHORT)
    every = every[np.lexsort((every, -count[every], at[first[every]] - at[last[every]], owner[every]))]
    for left in np.split(every, np.flatnonzero(np.diff(owner[every])) + 1):
        while len(left):
            best = left[0]
            part = slice(begin[best], begin[best] + count[best])
            order = np.argsort(mine[part], kind="stable")
            runs = mine[part][order]
            yield int(owner[best]), int(number[best]), at[runs], at[runs] + apart[part][order]
            if len(left) == 1:
                break
            between = np.searchsorted(runs, last[left], "right") - np.searchsorted(runs, first[left])
            within = (first[left] >= first[best]) & (last[left] <= last[best]) & (between >= count[left])
            left = left[~within | ((number[left] < number[best]) & (number[best] >= since[owner[best]]))]
            left = left[left != best]


#: Makes a table of ``stretch, other_id, places, others``.
Chained = Callable[[Iterator[tuple[int, int, list[int], list[int]]]], pa.Table]


def _searcher(drift: int, chained: Chained) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def searched(asked: pa.Table, among: pa.Table) -> pa.Table:
        among = among.select(["doc_id", "start", "runs"]).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        docs, starts = among["doc_id"].to_numpy(), among["start"].to_numpy()
        held, stretch = holders(among["runs"].to_pylist()), asked["stretch"].to_pylist()
        since, until = (np.searchsorted(docs, asked[n].to_numpy()) for n in ("earliest", "latest"))
        found = partners(asked["runs"].to_pylist(), held, since, until, drift)
        return chained((stretch[own], int(docs[number]), places.tolist(), (others + starts[number]).tolist()) for own, number, places, others in found)

    return searched


def earlier_holders(found: DataFrame, drift: int, chained: Chained, columns: str) -> DataFrame:
    """What ``chained`` makes, with ``columns``, of ``stretch, other_id, places, others``: documents that share crowded runs with a stretch.

    ``found`` has a row ``doc_id, start, stretch, open, runs`` for each stretch of each document;
    ``stretch`` is its signature, and only ``open`` ones are searched for. ``places`` count from the
    beginning of the stretch, ``others`` from that of the other document.
    """
    size = found.agg(F.sum(F.length("runs"))).first()[0] or 0
    blocks = 1 + size // _BLOCK_BYTES
    slices = max(blocks, _FEWEST)
    of_open = F.when(F.col("open"), F.col("doc_id"))
    kinds = found.groupBy("stretch").agg(
        F.min(F.struct("doc_id", "start", "runs")).alias("first"), F.min(of_open).alias("earliest"), F.max(of_open).alias("latest")
    )
    block, slice_ = F.expr(f"pmod(stretch, {blocks})"), F.expr(f"pmod(xxhash64(stretch), {slices})")
    among = kinds.select("first.*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    asked = kinds.where("latest is not null").select(
        "stretch", "earliest", "latest", "first.runs", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), slice_.alias("slice")
    )
    keys = [F.col(n).cast("int").alias(n) for n in ("block", "slice")]
    return asked.groupBy(*keys).cogroup(among.groupBy(*keys)).applyInArrow(_searcher(drift, chained), columns)
