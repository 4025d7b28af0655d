"""Places that documents have in common, found with hashes of word runs.

Two kinds of runs are looked up. Short ones survive in edited passages: a fixed share of all short
runs, chosen by their own hash, so that documents choose alike whatever stands around. Whole runs
find exact repeats: every run of as many words as a passage needs is looked up, grouped by the smallest
hash of the longer pieces in it, so that one such hash is moved for many runs. A byte tells the runs of
a group apart. A repeat is missed only if both documents it is compared with share that byte by chance.

Most runs are in one document alone. So they are moved as packed arrays, one row for each block of
documents and partition, and compared with numpy. A run that many documents hold is matched with
some of its first and last holders before, so matches grow with the text. Holders that no later one
needs are let go when a task's memory fills up. All holders of such a crowded run are handed on
beside the matches, for ``crowded_runs`` to search the rest of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.word_hashes import hash_texts, mix, run_hashes

#: Words of a short run, and the share of them that is looked up.
SHORT, SHARE = 4, 0.375
#: The share that suffices where the words around two equal short runs are equal, too.
_CALM_SHARE = 0.1
#: Holders with which one is matched: the first ones, and the ones just before it.
_FIRST, _BEFORE = 2, 2
#: Bytes of new runs that a task takes in before it compares them, runs compared at once, and words whose runs are packed together.
_HELD_BYTES, _AT_ONCE, _BLOCK_WORDS = 64_000_000, 250_000, 1_000_000
#: Bytes of text for one partition of runs, and of matches that a task holds before it sends them on.
_PART_BYTES, _SENT_BYTES = 2_000_000, 32_000_000

SHORT_RUN = np.dtype([("hash", "u8"), ("doc", "i8"), ("place", "i4"), ("around", "u1")])
#: Consecutive whole runs with one hash; ``lead`` is the distance from the first to the hashed piece.
WHOLE_RUNS = np.dtype([("hash", "u8"), ("doc", "i8"), ("place", "i4"), ("lead", "u2"), ("count", "u2")])
MATCH = np.dtype([("doc", "i8"), ("other", "i8"), ("place", "i4"), ("other_place", "i4"), ("whole", "u1")])
PACKED = "part int, kind int, n int, data binary, codes binary"


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ...`` for ranges of the given sizes, one behind the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def differs(*columns: np.ndarray) -> np.ndarray:
    """For sorted columns, whether a row differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return changed


def pack(records: np.ndarray, part: np.ndarray, kind: int = 0, codes: np.ndarray | None = None) -> list[tuple]:
    """Rows ``part, kind, n, data, codes``, one for each value of ``part``; ``data`` holds column by column.

    Of a hash, five bytes are enough, as its partition tells the rest.
    """
    order = np.argsort(part, kind="stable")
    records, codes = codes_of(records, codes, order) if codes is not None else (records[order], np.zeros(0, "u1"))
    ends = np.append(0, np.cumsum(records["count"], dtype=np.int64)) if len(codes) else np.zeros(len(records) + 1, np.int64)
    cuts = [*np.flatnonzero(differs(part[order])).tolist(), len(records)]
    rows = []
    for start, end in pairwise(cuts):
        columns = []
        for name in records.dtype.names:
            column = np.ascontiguousarray(records[name][start:end])
            columns.append((column.view("u1").reshape(-1, 8)[:, :5] if name == "hash" else column).tobytes())
        rows.append((int(part[order[start]]), kind, end - start, b"".join(columns), codes[ends[start] : ends[end]].tobytes()))
    return rows


def unpack(kind: np.dtype, n: int, data: bytes) -> np.ndarray:
    records, at = np.zeros(n, kind), 0
    for name in kind.names:
        size = 5 if name == "hash" else kind[name].itemsize
        column = np.frombuffer(data, "u1", n * size, at).reshape(n, size)
        records[name] = np.pad(column, ((0, 0), (0, kind[name].itemsize - size))).view(kind[name]).ravel()
        at += n * size
    return records


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["part", "kind", "n", "data", "codes"])


class Words(NamedTuple):
    """Hashes of the words of several documents, one behind the other."""

    hashes: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    left: np.ndarray  # words from this one to the end of its document


def words_of(hashes: np.ndarray, doc_ids: np.ndarray, count: np.ndarray, fewest: int) -> Words:
    """The words of those documents that have at least ``fewest``; document ``i`` has ``count[i]`` of the ``hashes``."""
    sizes = np.where(count >= fewest, count, 0)
    place = spread(np.zeros(len(sizes), np.int64), sizes)
    return Words(hashes[np.repeat(count >= fewest, count)], np.repeat(doc_ids, sizes), place, np.repeat(sizes, sizes) - place)


def short_runs(words: Words) -> np.ndarray:
    """The short runs that are looked up, with a byte for the words around each."""
    runs = run_hashes(words.hashes, SHORT)
    at = np.flatnonzero((runs < np.uint64(int(SHARE * 2**64))) & (words.left[: len(runs)] >= SHORT))
    edged = np.pad(runs, SHORT)
    before = np.where(words.place[at] >= SHORT, edged[at], np.uint64(0))
    behind = np.where(words.left[at] >= 2 * SHORT, edged[at + 2 * SHORT], np.uint64(0))
    out = np.zeros(len(at), SHORT_RUN)
    out["hash"], out["doc"], out["place"] = runs[at], words.doc[at], words.place[at]
    out["around"] = mix(before * np.uint64(3) + behind) >> np.uint64(56)
    return out


def places_of_least(values: np.ndarray, size: int) -> np.ndarray:
    """For each stretch of ``size`` values, the number of its first smallest one."""
    least, width = np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        a, b = least[:-step], least[step:]
        least, width = np.where(values[b] < values[a], b, a), width + step
    return least


def whole_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``size`` words, those with one piece of smallest hash together, and a byte of each run's own hash."""
    runs, piece = run_hashes(words.hashes, size), max(1, size * 2 // 3)
    at = np.flatnonzero(words.left[: len(runs)] >= size)
    if not len(at):
        return np.zeros(0, WHOLE_RUNS), np.zeros(0, "u1")
    pieces = run_hashes(words.hashes, piece)
    least = places_of_least(pieces, size - piece + 1)[at]
    cuts = np.flatnonzero(differs(least))
    first = at[cuts]
    out = np.zeros(len(cuts), WHOLE_RUNS)
    out["hash"], out["doc"], out["place"] = pieces[least[cuts]], words.doc[first], words.place[first]
    out["lead"], out["count"] = least[cuts] - first, np.diff(np.append(cuts, len(at)))
    return out, (runs[at] >> np.uint64(56)).astype("u1")


def _finder(size: int, parts: int, fewest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack the runs of all documents with at least ``fewest`` words."""

    def packed(short: list[np.ndarray], whole: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        near, far = np.concatenate(short), np.concatenate([w for w, _ in whole])
        part = [((r["hash"] >> np.uint64(40)) % np.uint64(parts)).astype(np.int64) for r in (near, far)]
        return as_batch(pack(near, part[0]) + pack(far, part[1], 1, np.concatenate([c for _, c in whole])))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, whole, held = [], [], 0
        for batch in batches:
            for part, hashes, count in hash_texts(batch.column(1)):
                words = words_of(hashes, batch.column(0).to_numpy()[part], count, fewest)
                short.append(short_runs(words)), whole.append(whole_runs(words, size))
                held += len(hashes)
                if held > _BLOCK_WORDS:
                    yield packed(short, whole)
                    short, whole, held = [], [], 0
        if short:
            yield packed(short, whole)

    return found


def linked(runs: np.ndarray, first: int = _FIRST, before: int = _BEFORE, every: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Matches of each run with equal ones of smaller documents, and the numbers of the runs that more holders may need.

    Each holder of a run is matched with the ``first`` holders and with the ``before`` ones next to
    it. Where a document has a run more often than the other, it goes through the other's places again.
    Unless ``every`` match is wanted, most of those with equal words around are left out.
    """
    order = np.argsort(runs["hash"])
    again = ~differs(runs["hash"][order])
    shared = again | np.append(again[1:], False)[: len(runs)]
    alone, order = order[~shared], order[shared]
    order = order[np.lexsort((runs["place"][order], runs["doc"][order], runs["hash"][order]))]
    runs = runs[order]
    fresh = differs(runs["hash"])
    holder = np.flatnonzero(fresh | differs(runs["doc"]))  # a document's first place of a run
    count = np.diff(np.append(holder, len(runs)))
    start = np.flatnonzero(fresh[holder])
    group = np.cumsum(fresh[holder]) - 1
    rank, holders = np.arange(len(holder)) - start[group], np.diff(np.append(start, len(holder)))[group]
    pairs = [(own, own - k) for k in range(1, before + 1) for own in [np.flatnonzero(rank >= k)]]
    pairs += [(own, start[group[own]] + k) for k in range(first) for own in [np.flatnonzero(rank > before + k)]]
    out = [np.zeros(0, MATCH)]
    for own, other in pairs:
        turn = spread(np.zeros(len(own), np.int64), count[own])
        mine = np.repeat(holder[own], count[own]) + turn
        theirs = np.repeat(holder[other], count[own]) + turn % np.repeat(count[other], count[own])
        if not every:
            few = mix(runs["hash"][mine]) < np.uint64(int(_CALM_SHARE / SHARE * 2**64))
            needed = few | (runs["around"][mine] != runs["around"][theirs])
            mine, theirs = mine[needed], theirs[needed]
        found = np.zeros(len(mine), MATCH)
        found["doc"], found["place"], found["other"], found["other_place"] = runs["doc"][mine], runs["place"][mine], runs["doc"][theirs], runs["place"][theirs]
        out.append(found)
    needed = order[np.repeat((rank < first) | (holders - rank <= before), count)]
    return np.concatenate(out), np.concatenate([alone, needed])


def codes_of(runs: np.ndarray, codes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` of ``runs`` (WHOLE_RUNS) and their share of ``codes``, which has a byte for each run."""
    sizes = runs["count"].astype(np.int64)
    return runs[chosen], codes[spread((np.cumsum(sizes) - sizes)[chosen], sizes[chosen])]


def linked_whole(runs: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches of whole runs with the first and the last document before that has them, and the numbers of ``runs`` still needed.

    Of matches at consecutive places of the same two documents, the first and the last are enough.
    """
    order = np.lexsort((runs["doc"], runs["hash"]))
    again = ~differs(runs["hash"][order])
    shared = np.zeros(len(runs), bool)
    shared[order] = again | np.append(again[1:], False)
    chosen = np.flatnonzero(shared)
    sizes = runs["count"][chosen].astype(np.int64)
    owner = np.repeat(chosen, sizes)
    turn = spread(np.zeros(len(chosen), np.int64), sizes)
    starts = np.cumsum(runs["count"], dtype=np.int64) - runs["count"]
    each = np.zeros(len(owner), SHORT_RUN)
    each["doc"], each["place"] = runs["doc"][owner], runs["place"][owner] + turn
    told = (runs["lead"][owner] - turn + 65536).astype(np.uint64) * np.uint64(256) + codes[starts[owner] + turn]
    each["hash"] = mix(runs["hash"][owner] ^ (told << np.uint64(40)))
    found, needed = linked(each, 1, 1, every=True)
    apart = found["other_place"].astype(np.int64) - found["place"]
    order = np.lexsort((found["place"], apart, found["other"], found["doc"]))
    found, apart = found[order], apart[order]
    begins = differs(found["doc"], found["other"], apart, found["place"] - np.arange(len(found)))
    found = found[begins | np.append(begins[1:], True)[: len(found)]]
    found["whole"] = 1
    keep = ~shared
    keep[owner[needed]] = True
    return found, np.flatnonzero(keep)


def _matcher(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sent(*held: list[np.ndarray]) -> pa.RecordBatch:
        """All rows held, matches and crowded runs, with one packed row of each kind for a partition."""
        packed = []
        for kind, rows in enumerate(map(np.concatenate, held)):
            packed += pack(rows, (mix(rows["doc"].astype("u8")) % np.uint64(parts)).astype(np.int64), kind)
            held[kind][1:] = []
        return as_batch(packed)

    def in_turns(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Numbers of the runs by turns; equal hashes are in the same turn."""
        turns = 1 + size // _AT_ONCE
        return (np.flatnonzero(hashes % np.uint64(turns) == turn) for turn in range(turns))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, whole, codes = [np.zeros(0, SHORT_RUN)], [np.zeros(0, WHOLE_RUNS)], [np.zeros(0, "u1")]
        crowded = [np.zeros(0, "u8")]
        matches, let_go = [np.zeros(0, MATCH)], [np.zeros(0, SHORT_RUN)]

        def compared() -> Iterator[pa.RecordBatch]:
            """Match all runs held with each other; only those that later ones may need are held on."""
            near, far, own = map(np.concatenate, (short, whole, codes))
            for held in (short, whole, codes):
                held.clear()
            for chosen in in_turns(near["hash"], len(near)):
                part = near[chosen]
                found, needed = linked(part)
                short.append(part[needed]), matches.append(found)
                let_go.append(np.delete(part, needed))
                crowded.append(np.unique(let_go[-1]["hash"]))
                if sum(rows.nbytes for rows in (*matches, *let_go)) > _SENT_BYTES:
                    yield sent(matches, let_go)
            for chosen in in_turns(far["hash"], len(own)):
                part, bytes_ = codes_of(far, own, chosen)
                found, needed = linked_whole(part, bytes_)
                matches.append(found)
                for held, kept in zip((whole, codes), codes_of(part, bytes_, needed)):
                    held.append(kept)

        taken = 0
        for batch in batches:
            for row in range(batch.num_rows):
                _, kind, n, data, own = (c[row].as_py() for c in batch.columns)
                (whole if kind else short).append(unpack(WHOLE_RUNS if kind else SHORT_RUN, n, data))
                if kind:
                    codes.append(np.frombuffer(own, "u1"))
                taken += len(data) + len(own)
                if taken > _HELD_BYTES:
                    yield from compared()
                    taken = 0
        yield from compared()
        hashes = np.unique(np.concatenate(crowded))
        let_go += [part[np.isin(part["hash"], hashes)] for part in short]
        yield sent(matches, let_go)

    return matched


def shared_runs(texts: DataFrame, size: int, fewest: int) -> DataFrame:
    """Packed matches between documents of ``texts`` (doc_id, text), all those of a document in one value of ``part``.

    A match says that a short run (``SHORT`` words), or a whole one of ``size`` words, stands at
    ``place`` of ``doc`` and at ``other_place`` of ``other``, a smaller document. Documents of fewer
    than ``fewest`` words are left out. A match can be listed more than once. Rows of ``kind`` 1 hold
    the short runs (SHORT_RUN) that more documents have than were matched.
    """
    # several a task, so that tasks are even, but no more than the text fills: every task sends rows to all of them
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + text_bytes // _PART_BYTES)
    runs = texts.mapInArrow(_finder(size, parts, fewest), PACKED)
    return runs.repartition("part").mapInArrow(_matcher(parts), PACKED)
