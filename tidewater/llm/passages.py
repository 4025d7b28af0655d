"""Repeated passages across documents, exact or with small edits, by collinear chaining.

1. ``shared_runs`` finds places where a document and an earlier one have the same few words, or the
   same ``min_words`` words.
2. The matches of a document with one earlier document are chained: matches that advance in both,
   scored by the words they cover less a cost for gaps. A Fenwick tree gives each match its best
   predecessor. Of chains with several documents over the same words, the best one counts.
3. Runs that many documents have were matched with a few of them only. ``crowded_runs`` searches all
   others, and what it finds is chained, too. A single match beside such runs is a chain by itself.
4. The words around each chain are fetched from both documents and aligned, which fixes where its
   passages begin and end and how many words agree. Long differences part a chain into several.

Places count words, from 0. Words and runs are those of ``word_hashes``.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import lt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import cut_lineage, unused_name
from tidewater.llm.crowded_runs import earlier_holders, stretches
from tidewater.llm.shared_runs import MATCH, SHORT, SHORT_RUN, differs, shared_runs, unpack
from tidewater.llm.word_hashes import as_bytes, hash_texts, word_spans

GAP_COST = 0.04
#: Words fetched on either side of a chain, and the longest run of differing words in a passage.
MARGIN, MAX_GAP = 50, 10
#: Matches as many words apart are never chained.
REACH = int(SHORT / GAP_COST)


def best_chains(places: list[int], others: list[int]) -> list[list[tuple[int, int]]]:
    """Chains of matches ``(places[i], others[i])``, which are sorted by place.

    A chain rises in both texts. Each match adds the words of a seed and pays ``GAP_COST`` for
    every word passed in either text since its predecessor; it starts a chain of its own where
    that is better. Chains are taken best first, each up to where it meets one taken before, so
    that every match is in one chain at most. Those whose matches all overlap are left out.
    """
    earlier, score = predecessors(places, others)
    chains, taken = [], [False] * len(places)
    for i in sorted(range(len(places)), key=score.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not taken[i]:
            taken[i] = True
            chain.append((places[i], others[i]))
            i = earlier[i]
        if chain and chain[0][0] - chain[-1][0] >= SHORT:
            chains.append(chain[::-1])
    return chains


def predecessors(places: list[int], others: list[int]) -> tuple[list[int], list[float]]:
    """The match before each one in its best chain, -1 for none, and the score of that chain."""
    earlier, score = [], []
    if all(map(lt, places, places[1:])) and all(map(lt, others, others[1:])):  # then it is always the match just before
        value = 0.0
        for i, (place, other) in enumerate(zip(places, others)):
            paid = GAP_COST * (place + other)
            before = value - paid if i else 0.0
            earlier.append(i - 1 if before > 0 else -1)
            score.append(SHORT + (before if before > 0 else 0.0))
            value = score[i] + paid
        return earlier, score
    ranks = sorted(set(others))
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)  # best score plus paid distance, up to a rank
    waiting: list[tuple[int, float, int]] = []  # matches at one place become predecessors of later places only
    for i, (place, other) in enumerate(zip(places, others)):
        if i and place != places[i - 1]:
            for rank, value, j in waiting:
                while rank < len(tree):
                    tree[rank] = max(tree[rank], (value, j))
                    rank += rank & -rank
            waiting = []
        rank = bisect_left(ranks, other)
        best, at = (0.0, -1), rank
        while at:
            best = max(best, tree[at])
            at -= at & -at
        paid = GAP_COST * (place + other)
        before = best[0] - paid if best[1] >= 0 else 0.0
        follows = before > 0
        earlier.append(best[1] if follows else -1)
        score.append(SHORT + (before if follows else 0.0))
        waiting.append((rank + 1, score[i] + paid, i))
    return earlier, score


def entries(chain: list[tuple[int, int]]) -> list[int]:
    """Places, in both texts by turns, of the first match and of those behind a long gap."""
    far = [m for before, m in pairwise(chain) if max(m[0] - before[0], m[1] - before[1]) > MAX_GAP]
    return [place for match in (chain[0], *far) for place in match]


def straight_chains(rows: np.ndarray, min_words: int) -> list[list[tuple[int, int]]]:
    """Chains of equal runs ``(place, other)`` that overlap or touch and lie equally far apart in both texts."""
    rows = rows[np.lexsort((rows[:, 0], rows[:, 1] - rows[:, 0]))]
    step = np.diff(rows, axis=0)
    parts = np.split(rows, np.flatnonzero((step[:, 0] != step[:, 1]) | (step[:, 0] > min_words)) + 1)
    tail = min_words - SHORT
    return [[(int(p[0, 0]), int(p[0, 1])), (int(p[-1, 0]) + tail, int(p[-1, 1]) + tail)] for p in parts if len(p)]


class Chain(NamedTuple):
    other: int
    whole: bool
    matches: list[tuple[int, int]]
    starts: list[int]


def best_over(chains: list[Chain]) -> list[Chain]:
    """``chains`` of one document without those for which another document agrees in as many places or more.

    A chain of whole runs agrees everywhere between its ends, so nothing within it is needed.
    """
    places = [[m[0] for m in c.matches] for c in chains]
    order = sorted(range(len(chains)), key=lambda i: (not chains[i].whole, places[i][0] - places[i][-1], -len(places[i]), chains[i].other))
    kept: list[int] = []
    for i in order:
        first, last = places[i][0], places[i][-1]
        for k in kept:
            if places[k][0] <= first and last <= places[k][-1]:
                if chains[k].whole or (not chains[i].whole and bisect_right(places[k], last) - bisect_left(places[k], first) >= len(places[i])):
                    break
        else:
            kept.append(i)
    return [chains[i] for i in kept]


def near_another(rows: np.ndarray) -> np.ndarray:
    """Whether a match, of rows sorted by documents and place, has another of the same two documents close enough to chain with."""
    near = (np.diff(rows["place"]) * GAP_COST < SHORT) & (rows["doc"][1:] == rows["doc"][:-1]) & (rows["other"][1:] == rows["other"][:-1])
    return np.append(near, False) | np.append(False, near)


def beside_crowded(rows: np.ndarray, crowded: np.ndarray, open_stretches: np.ndarray) -> list[tuple]:
    """Chains (doc_id, other_id, ...) of one match each, of ``rows`` that lie near a stretch of crowded runs but at none of them.

    Such a match may be all that tells a document with the whole passage from earlier ones with the
    same crowded runs. The chain goes as far as the stretch; ``open_stretches`` has rows doc, start, end.
    """
    docs = np.unique(open_stretches[:, 0])
    if not len(docs):
        return []

    def keys(doc: np.ndarray, place: np.ndarray) -> np.ndarray:
        return (np.searchsorted(docs, doc) << 32) + place

    rows, crowded = (r[np.isin(r["doc"], docs)] for r in (rows, crowded))
    rows = rows[~np.isin(keys(rows["doc"], rows["place"]), keys(crowded["doc"], crowded["place"]))]
    begins = keys(open_stretches[:, 0], open_stretches[:, 1])
    order = np.argsort(begins)
    behind = np.searchsorted(begins[order], keys(rows["doc"], rows["place"]))
    found = {}
    for near in (behind - 1, behind):
        own = open_stretches[order[np.clip(near, 0, len(order) - 1)]]
        close = (own[:, 0] == rows["doc"]) & (own[:, 1] - rows["place"] < REACH) & (rows["place"] - own[:, 2] < REACH)
        for i in np.flatnonzero(close).tolist():
            _, start, end = own[i].tolist()
            doc, other, place, other_place = rows[i].tolist()[:4]
            start, end = min(start, place), max(end - SHORT, place)
            found.setdefault(i, (doc, other, start, max(other_place - place + start, 0), end, other_place - place + end, [place, other_place]))
    return list(found.values())


_CHAIN = ["doc_id", "other_id", "start", "other_start", "end", "other_end", "entries"]
_CHAIN_KINDS = [pa.int64()] * 6 + [pa.list_(pa.int64())]


def _chainer(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chain the matches of each document with each earlier one; a document's matches are all in one task.

    Stretches of crowded runs are rows of their own. Those within an exact repeat are not open.
    """
    names = [*_CHAIN, "stretch", "open", "runs"]
    kinds = [*_CHAIN_KINDS, pa.int64(), pa.bool_(), pa.binary()]

    def of_document(rows: np.ndarray) -> list[tuple[int, Chain]]:
        chains = []
        for own in np.split(rows, np.flatnonzero(np.diff(rows["other"])) + 1):
            other, whole = int(own["other"][0]), own["whole"] == 1
            near = own[~whole]
            found = best_chains(near["place"].tolist(), near["other_place"].tolist()) if len(near) > 1 else []
            chains += [Chain(other, False, c, entries(c)) for c in found]
            if whole.any():
                places = np.stack([own["place"][whole], own["other_place"][whole]], axis=1)
                chains += [Chain(other, True, c, [*c[0]]) for c in straight_chains(places, min_words)]
        return [(int(rows["doc"][0]), c) for c in best_over(chains)]

    def of_part(held: list[np.ndarray], crowded: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate([np.zeros(0, MATCH), *held])
        rows = rows[np.lexsort([rows[n] for n in reversed(MATCH.names)])]
        rows = rows[differs(*[rows[n] for n in MATCH.names])]
        near = near_another(rows) | (rows["whole"] == 1) if len(rows) else np.zeros(0, bool)
        single, rows = rows[~near], rows[near]
        chains = [c for own in np.split(rows, np.flatnonzero(np.diff(rows["doc"])) + 1) if len(own) for c in of_document(own)]
        repeats: dict[int, list[tuple[int, int]]] = {}
        for doc, c in chains:
            if c.whole:
                repeats.setdefault(doc, []).append((c.matches[0][0], c.matches[-1][0] + SHORT))
        found = [(doc, c.other, *c.matches[0], *c.matches[-1], c.starts, None, None, None) for doc, c in chains]
        all_crowded, open_ = np.concatenate([np.zeros(0, SHORT_RUN), *crowded]), []
        for doc, start, end, stretch, runs in stretches(all_crowded, REACH):
            is_open = not any(a <= start and end <= b for a, b in repeats.get(doc, ()))
            if end - start >= 2 * SHORT:  # less is no passage
                found.append((doc, None, start, None, end, None, None, stretch, is_open, runs))
                if is_open:
                    open_.append((doc, start, end))
        found += [(*c, None, None, None) for c in beside_crowded(single, all_crowded, np.array(open_, np.int64).reshape(-1, 3))]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], names)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, ([], [])
        for batch in batches:
            for part, kind, n, data in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if last is not None and part != last:
                    yield of_part(*held)
                    held = ([], [])
                last = part
                held[kind].append(unpack(SHORT_RUN if kind else MATCH, n, data))
        if last is not None:
            yield of_part(*held)

    return chained


def _chain_crowded(shared: Iterator[tuple[int, int, list[int], list[int]]]) -> pa.Table:
    """Chain the places that a stretch and an earlier document share; ``doc_id`` is the stretch."""
    found = [(stretch, other, *c[0], *c[-1], entries(c)) for stretch, other, places, others in shared for c in best_chains(places, others)]
    return pa.table([pa.array([f[i] for f in found], kind) for i, kind in enumerate(_CHAIN_KINDS)], _CHAIN)


def with_crowded(found: DataFrame, columns: str) -> DataFrame:
    """The chains of ``found``, and those of its open stretches with all earlier documents that share crowded runs."""
    held = found.where("stretch is not null")
    chains = earlier_holders(held, MAX_GAP, _chain_crowded, columns).withColumnRenamed("doc_id", "stretch")
    own = held.where("open").select("doc_id", "stretch", F.col("start").alias("begin"))
    rest = chains.join(own, "stretch").where("other_id < doc_id").select(
        "doc_id", "other_id", (F.col("start") + F.col("begin")).alias("start"), "other_start", (F.col("end") + F.col("begin")).alias("end"), "other_end",
        F.transform("entries", lambda place, i: F.when(i % 2 == 0, place + F.col("begin")).otherwise(place)).alias("entries"),
    )
    return found.where("stretch is null").select(rest.columns).unionByName(rest)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two bytes of the hash of each word in the asked ranges of each document."""
    for batch in batches:
        out: list[tuple] = []
        doc_ids, ranges = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for part, hashes, count in hash_texts(batch.column(1)):
            for doc_id, asked, words in zip(doc_ids[part], ranges[part], np.split(hashes.astype("<u2"), np.cumsum(count)[:-1])):
                out += [(doc_id, r["from"], r["to"], words[r["from"] : r["to"]].tobytes()) for r in asked]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)], ["id", "from", "to", "words"])


def align(a: list[int], b: list[int], starts: list[tuple[int, int]], last: int, min_equal: float) -> list[tuple[int, int, int, int, int]]:
    """Passages of a chain: begin in both texts, end in both, and the number of equal words.

    ``starts`` are places in ``a`` and ``b`` of the chain's first match and of those behind a long
    gap, ``last`` is the place of its last match in ``a``. Equal words are followed from a start in
    both directions, over short differences; up to the last match, a difference may have up to
    ``MAX_GAP`` words in either text. Behind a longer one, the next start begins a passage of its
    own. A passage goes on as long as the share ``min_equal`` of its words is equal.
    """

    def follow(i: int, j: int, step: int, equal: int = 0, size: int = 0) -> tuple[int, int, int] | None:
        """Farthest end from (i, j) of a passage that has ``equal`` of ``size`` words already.

        Up to two differing words are skipped if four equal ones follow.
        """
        end, begin = None, i
        while 0 <= i < len(a) and 0 <= j < len(b):
            if a[i] == b[j]:
                equal += 1
                i, j = i + step, j + step
                if equal >= min_equal * (size + abs(i - begin)):
                    end = i, j, equal
                continue
            for di, dj in ((1, 1), (1, 0), (0, 1), (2, 2)):
                x, y = i + di * step, j + dj * step
                ahead = range(4)
                if all(0 <= x + k * step < len(a) and 0 <= y + k * step < len(b) and a[x + k * step] == b[y + k * step] for k in ahead):
                    i, j = x, y
                    break
            else:
                break
        return end

    found: list[tuple[int, int, int, int, int]] = []
    steps = range(MAX_GAP + 1)
    for i, j in starts:
        if found and (i < found[-1][2] or j < found[-1][3]):
            continue
        while (ahead := follow(i, j, 1)) is not None:
            right, other_right, equal = ahead
            left, other_left, equal = follow(i - 1, j - 1, -1, equal, right - i) or (i - 1, j - 1, equal)
            i = None
            while right < last:  # a longer difference: go on behind it, at the nearest equal run
                runs = {tuple(b[other_right + e : other_right + e + 4]): e for e in reversed(steps)}
                gaps = [(d + e, d, e) for d in steps if (e := runs.get(tuple(a[right + d : right + d + 4]))) is not None]
                if not gaps:
                    break
                _, d, e = min(gaps)
                more = follow(right + d, other_right + e, 1, equal, right + d - left - 1)
                if more is None:  # too much differs for one passage
                    i, j = right + d, other_right + e
                    break
                right, other_right, equal = more
            found.append((left + 1, other_left + 1, right, other_right, equal))
            if i is None:
                break
    return found


def _aligner(min_equal: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "other_id", "start", "other_start", "end", "other_end", "equal_words"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for at in range(batch.num_rows):
                r = batch.slice(at, 1).to_pylist()[0]
                a, b = (np.frombuffer(r[side], "<u2").tolist() for side in ("words", "other_words"))
                own, other = r["from"], r["other_from"]
                starts = [(i - own, j - other) for i, j in zip(r["entries"][::2], r["entries"][1::2])]
                for i, j, k, m, equal in align(a, b, starts, r["end"] - own, min_equal):
                    out.append((r["doc_id"], r["other_id"], i + own, j + other, k + own, m + other, equal))
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.int64()) for i in range(len(names))], names)

    return aligned


def repeated_passages(docs: DataFrame, min_words: int = 50, min_equal: float = 0.8) -> DataFrame:
    """One row per passage of ``docs`` (doc_id, text) that an earlier document has as well.

    ``doc_id`` holds the passage from word ``start`` up to ``end``, and ``other_id``, a smaller
    ``doc_id``, from ``other_start`` up to ``other_end``. A passage has at least ``min_words``
    words, of which the share ``min_equal`` is equal in order (``equal_words``). The earliest
    document of a repeated passage is in no row's ``doc_id``. A passage whose parts stem from
    several earlier documents gives a row for each part that is long enough by itself. A passage
    within another one of the same document gives no row of its own.

    Null and empty texts, texts of fewer than four words and rows with a null ``doc_id`` give no
    rows. ``doc_id`` should be unique: rows that repeat one are never compared with each other.
    Other columns are ignored. An empty table gives no rows.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    longs = ", ".join(f"{n} bigint" for n in ("doc_id", "other_id", "start", "other_start", "end", "other_end"))
    columns = f"{longs}, entries array<bigint>"
    # no name holds on to the matches, so that Spark can delete their files once the chains are written
    found = (
        shared_runs(texts, min_words, int(min_equal * min_words))
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_chainer(min_words), f"{columns}, stretch bigint, open boolean, runs binary")
        .transform(cut_lineage)
    )
    chains = with_crowded(found, columns).select(
        "*",
        F.greatest(F.col("start") - MARGIN, F.lit(0)).alias("from"),
        (F.col("end") + SHORT + MARGIN).alias("to"),
        F.greatest(F.col("other_start") - MARGIN, F.lit(0)).alias("other_from"),
        (F.col("other_end") + SHORT + MARGIN).alias("other_to"),
    ).transform(cut_lineage)
    asked = (
        chains.select(F.col("doc_id").alias("id"), "from", "to")
        .unionByName(chains.select(F.col("other_id").alias("id"), F.col("other_from").alias("from"), F.col("other_to").alias("to")))
        .distinct()
        .groupBy("id", F.expr("`from` div 256"))  # a much copied document is asked for many ranges
        .agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    )
    wanted = texts.join(asked, texts.doc_id == asked.id).select("id", "text", "ranges")
    words = wanted.mapInArrow(_slices, "id bigint, from bigint, to bigint, words binary").transform(cut_lineage)
    own = words.select(F.col("id").alias("doc_id"), "from", "to", "words")
    other = words.select(F.col("id").alias("other_id"), F.col("from").alias("other_from"), F.col("to").alias("other_to"), F.col("words").alias("other_words"))
    aligned = chains.join(own, ["doc_id", "from", "to"]).join(other, ["other_id", "other_from", "other_to"]).mapInArrow(_aligner(min_equal), f"{longs}, equal_words bigint")
    long_enough = (F.col("end") - F.col("start") >= min_words) & (F.col("equal_words") >= min_equal * (F.col("end") - F.col("start")))
    # of passages within each other, the longest stays, and of equal ones that of the earliest document
    wider = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "other_id", "other_start").rowsBetween(Window.unboundedPreceding, -1)
    found = aligned.where(long_enough).withColumn("reached", F.max("end").over(wider))
    return found.where("reached is null or reached < end").drop("reached")


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (begin, end); what separates the rest stays as it is."""
    data = as_bytes(text)
    starts, ends = word_spans(data)
    kept, at = [], 0
    for a, b in sorted(spans):
        a, b = int(starts[a]), int(ends[min(b, len(ends)) - 1])
        if a > at:
            kept.append(data[at:a])
        at = max(at, b)
    return np.concatenate([*kept, data[at:]]).tobytes().decode("utf-8", "replace")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the words that ``passages`` found in them; the earliest copy of each stays.

    Documents without passages are returned unchanged, with all their columns. Those of which no
    word is left go. ``n_chars``, if it is there, follows the new text.
    """
    found = unused_name(docs, "spans")
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(found))
    joined = docs.join(spans, "doc_id", "left").select(*docs.columns, found)
    at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without_words(t.as_py(), [(s["start"], s["end"]) for s in spans.as_py()]) if spans.is_valid else t.as_py()
                for t, spans in zip(batch.column(at), batch.column(batch.num_columns - 1))
            ]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    out = joined.mapInArrow(cut, joined.schema).where(F.col(found).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(found)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
