"""Vector codes against plain integer arithmetic over every codebook entry."""

import math
import random

import numpy as np
import pytest

from tidewater.llm.vector_codes import distances, encode_vectors, far_apart, nearest_entries

SCHEMA = "vec_id bigint, embedding array<float>, label int, carried string, parts int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes and codebooks by comparing each part with each entry."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    size = len(rows[0][1]) // parts
    cut = [[v[p * size : p * size + size] for p in range(parts)] for _, v in rows]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut:
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(near) for c in zip(*near)] if near else entry for near, entry in zip(own, book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(rows, found)}, books


@pytest.mark.parametrize(("count", "spread"), [(300, 1.0), (200, 0.001), (5, 1.0)])
def test_codes_equal_plain_arithmetic(spark, count, spread):
    rng = random.Random(count)
    near = [[rng.gauss(0, spread) for _ in range(16)] for _ in range(20)]
    vectors = [[float(np.float32(x + rng.gauss(0, spread / 9))) for x in rng.choice(near)] for _ in range(count - 2)] + [[0.0] * 16] * 2
    rows = list(zip(rng.sample(range(10**6), count), vectors))
    codes, books = plain_codes(rows)
    found = encode_vectors(spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA).repartition(5), carry=["label", "carried"])
    assert found.codebooks.tolist() == books
    got = found.rows.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == codes
    assert {(r.label, r.carried) for r in got} == {(1, "x")}


def test_unusable_vectors_give_no_rows(spark):
    good = [0.5] * 8
    odd = [None, [], [None] * 8, [math.nan] + good[1:], [math.inf] + good[1:], [1e30] + good[1:], good[1:]]
    rows = [(i, v, None, None, None) for i, v in enumerate([*odd[:-1], good, good, odd[-1]])] + [(None, good, None, None, None)]
    found = encode_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(str(r.vec_id) for r in found.rows.collect()) == ["6", "7", "None"]
    empty = encode_vectors(spark.createDataFrame(rows, SCHEMA).where("false"))
    assert empty.rows.count() == 0 and empty.codebooks.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(spark.createDataFrame([(1, [1.0] * 9, 1, "", 1)], SCHEMA))


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(3)
    for scale in (3, 1000, 1 << 27):
        parts, entries = rng.integers(-scale, scale, (500, 4)), rng.integers(-scale, scale, (16, 4))
        entries[9] = entries[2]
        pivots = far_apart(entries)
        index, best = nearest_entries(parts, distances(parts, pivots), pivots, entries)
        exact = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (index == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
