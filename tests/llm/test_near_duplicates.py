"""Near-duplicate classes and connected components against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import near_duplicates as nd
from tidewater.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, bucket string, node int"


def shingles(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def classes(docs):
    sets = {i: shingles(t) for i, t in docs}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    near = [edited(base, rng, rng.randrange(1, 9)) for _ in range(60)]
    copies = ["The same words again and again here"] * 40 + ["THE same\twords again\n and again here"]
    short = ["one two", "ONE  two", "two one", "one", "", "  \n ", None, "\x1cone two"]
    long = " ".join(f"v{rng.randrange(5000)}" for _ in range(60_000))
    texts = near + copies + short + [long, long + " end", "é è à ö ü", "É è à ö ü"]
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_classes_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs).collect()}
    assert got == classes(texts)


def test_blocks_of_a_large_bucket_meet(spark, texts, monkeypatch):
    monkeypatch.setattr(nd, "_BLOCK_MEMBERS", 7)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)
    assert {r.doc_id: r.component_id for r in nd.near_duplicates(docs).collect()} == {i: c for i, (_, c, _) in classes(texts).items()}


def test_no_documents_and_null_ids(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = nd.near_duplicates(spark.createDataFrame([(None, "a b c d e f", "", 0), (4, "a b c d e f", "", 0), (4, "a b c d e f", "", 0)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (4, 4, True), (4, 4, True)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (300, None), (50, 51), (51, 50)], "u bigint, v bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 50: 50, 51: 50}
    assert connected_components(edges.where(F.lit(False))).count() == 0
