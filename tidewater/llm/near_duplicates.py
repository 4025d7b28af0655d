"""Near-duplicate documents: MinHash signatures, banding, verification and components.

1. A document is the set of its distinct five-word runs. Documents with equal sets are one class,
   represented by the smallest ``doc_id``; only classes go on.
2. A signature holds the set's minima under many universal hash functions. Its bands of a few
   minima each are bucket keys: two sets that are alike at the threshold share a bucket except
   with a probability of a few in a million.
3. Within a bucket, signatures are compared. Sets whose signatures agree too little to reach the
   threshold are let go; the rest form small clusters, many of them found by several bands.
4. Each distinct cluster is compared on its full sets, exactly.
5. Links become components with alternating large-star and small-star steps.

A bucket may hold a large share of all documents. It is cut into blocks, and each pair of blocks
is compared on its own as a matrix product, so that no task holds a whole bucket, no pairs of
documents are written out, and yet every two members meet. A task returns a spanning forest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import cut_lineage
from tidewater.llm.components import connected_components
from tidewater.llm.word_hashes import as_bytes, hash_words, run_hashes, word_spans

SHINGLE_WORDS = 5
HASHES, BAND = 128, 4
#: Share of minima that must agree for a pair to be compared on full sets. A pair at the
#: threshold of 0.75 falls below it once in ten million times.
_AGREE = 0.55
#: A block holds at most about so many members and shingles.
_BLOCK_MEMBERS, _BLOCK_SHINGLES = 1000, 2_000_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, HASHES, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; all its words are one run if they are fewer."""
    data = as_bytes(text)
    words = hash_words(data, *word_spans(data))
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function ``a * x + b`` over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start : start + 1024, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One bucket key per band of minima."""
    return run_hashes(least, BAND)[::BAND] + np.arange(HASHES // BAND, dtype=np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            if len(shingles):
                least = minima(shingles)
                signature = (least >> np.uint64(48)).astype("<u2").tobytes()
                name = hashlib.md5(shingles.tobytes()).digest()
                rows.append((len(shingles), name, signature, band_keys(least).view(np.int64)))
            else:
                rows.append((0, None, None, None))
        sizes, sets, signatures, bands = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "signature", "bands"],
        )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal first column, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[-1].column(0)[0] != batch.column(0)[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            root[i], front = i, [i]
            while front:
                new = linked[front].any(axis=0) & (root < 0)
                root[new] = i
                front = np.flatnonzero(new).tolist()
    return root


def _alike_signatures(members: list[bytes]) -> np.ndarray:
    signatures = np.stack([np.frombuffer(m, "<u2") for m in members])
    agree = np.zeros((len(members), len(members)), np.uint8)
    for column in signatures.T:
        agree += column[:, None] == column
    return agree >= _AGREE * HASHES


def _alike_sets(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    """Exact test of ``100 * intersection >= percent * union`` for all pairs of a cluster."""

    def alike(members: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(m, np.uint64) for m in members]
        sizes = np.array([len(s) for s in sets])
        values, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = count[where] > 1  # a shingle of one set alone is in no intersection
        column = (np.cumsum(count > 1) - 1)[where[shared]]
        owner = owner[shared]
        both = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (start, start + 4096))
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            both += has @ has.T
        both = both.astype(np.int64)
        return 100 * both >= percent * (sizes[:, None] + sizes - both)

    return alike


def _in_blocks(members: DataFrame, attach: Callable[[DataFrame], DataFrame], alike: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Compare all members of each ``bucket``; rows ``cluster, root, node`` for members with a partner.

    ``members`` has ``bucket, node, n_shingles``. ``attach`` turns rows ``pair, node`` into
    ``pair, node`` and what ``alike`` compares, so that this is moved but once.
    """
    size = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / _BLOCK_MEMBERS, F.col("shingles") / _BLOCK_SHINGLES)).cast("int")
    dealt = members.join(size.select("bucket", blocks.alias("blocks")), "bucket").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    met = dealt.select(F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"), "bucket", "own", "node")
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for group in _groups(batches):
            nodes = group.column(1).to_numpy()
            if len(nodes) > 1:
                root = _forest(alike(group.column(2).to_pylist()))
                for first in np.unique(root):
                    if (cluster := np.unique(nodes[root == first])).size > 1:
                        name = int.from_bytes(hashlib.md5(cluster.tobytes()).digest()[:8], "little", signed=True)
                        out += [(name, int(cluster[0]), n) for n in cluster.tolist()]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["cluster", "root", "node"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["cluster", "root", "node"])

    rows = attach(met.select(pair.alias("pair"), "node")).repartition("pair").sortWithinPartitions("pair", "node")
    return rows.mapInArrow(compare, "cluster bigint, root bigint, node bigint").distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (doc_id, text).

    Documents are linked if their sets' intersection is at least ``percent`` of the union.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks that
    document. Null texts and texts without words have an empty set and are linked with nothing.
    ``doc_id`` should be unique: rows that repeat one are returned each, and as a node they are
    one. A row with a null ``doc_id`` is returned as its own, kept, with a null component. Other
    columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = texts.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, set_id binary, signature binary, bands array<bigint>").transform(cut_lineage)
    # equal sets have equal sketches, so any row of a class can stand for it
    same = [F.first(c).alias(c) for c in ("n_shingles", "signature", "bands")]
    first = sketches.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"), *same)
    keyed = first.select(F.explode("bands").alias("bucket"), "node")
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")).where("n > 1")
    once = shared.groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket")  # bands often gather the same members
    sizes = first.select("node", "n_shingles")
    candidates = keyed.join(once, "bucket").join(sizes, "node").transform(cut_lineage)
    signatures = first.select("node", "signature")
    likely = _in_blocks(candidates, lambda met: met.join(signatures, "node").select("pair", "node", "signature"), _alike_signatures)
    clusters = likely.select(F.col("cluster").alias("bucket"), "node").distinct().join(sizes, "node").transform(cut_lineage)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sets, pa.binary())], ["pair", "node", "shingles"])

    def with_sets(met: DataFrame) -> DataFrame:
        asked = texts.join(met, texts.doc_id == met.node).select("pair", "node", "text")
        return asked.mapInArrow(full_sets, "pair bigint, node bigint, shingles binary")

    links = _in_blocks(clusters, with_sets, _alike_sets(percent))
    components = connected_components(links.select(F.col("node").alias("u"), F.col("root").alias("v")))
    classes = first.select("set_id", "node").join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("set_id").isNull() | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(classes, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
