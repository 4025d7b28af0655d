"""Periodic runs against a search of every period, word by word."""

import random

import pytest

from tidewater.llm.periodic_runs import find_runs, periodic_runs, without_repeats


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(shortest, 2 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_text(rng):
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(3)):
        at, size = rng.randrange(len(words) + 1), rng.randrange(1, 12)
        words[at:at] = (words[at : at + size] * 40)[: rng.randrange(100)]
    return words


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_search_of_every_period(shortest):
    rng = random.Random(shortest)
    for _ in range(60):
        texts = [made_text(rng) for _ in range(rng.randrange(1, 12))]
        got = [[tuple(r) for r in runs.tolist()] for runs in find_runs(texts, shortest)]
        assert got == [plain_runs(t, shortest) for t in texts]


def test_long_texts():
    words = [b"a"] * 200_000
    assert find_runs([words])[0].tolist() == [[0, 200_000, 1]]
    assert find_runs([[b"%d" % (i % 70_000) for i in range(200_000)]])[0].tolist() == [[0, 200_000, 70_000]]
    assert [len(r) for r in find_runs([[], words[:11], [b"%d" % i for i in range(5000)]])] == [0, 0, 0]


def test_a_run_is_cut_down_to_its_first_period(spark):
    # an em space separates no words
    texts = {1: "start " + "a b c " * 4 + "end", 2: None, 3: " \n", 4: "A a " * 3 + "A a", 5: "one\u2003two " * 12, 6: "x y " * 6 + "x z"}
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()] + [(6, texts[6], "own")], "doc_id int, text string, runs string")
    rows = periodic_runs(docs).collect()
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert len(rows) == 7 and found == {
        1: ([(1, 12, 3)], "start a b c end"),
        2: ([], ""),
        3: ([], ""),
        4: ([], "A a A a A a A a"),
        5: ([(0, 12, 1)], "one\u2003two"),
        6: ([(0, 13, 2)], "x y z"),
    }
    assert periodic_runs(docs.where("false")).count() == 0


def test_overlapping_runs():
    words = b"a a a a b a a a a b a a a a b".split()
    runs = find_runs([words], 4)[0]
    assert runs.tolist() == [[0, 4, 1], [0, 15, 5], [5, 4, 1], [10, 4, 1]]
    assert without_repeats(words, runs) == [b"a", b"b"]
