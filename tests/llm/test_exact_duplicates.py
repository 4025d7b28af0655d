"""Exact duplicates against a dictionary of texts, at widths that need many passes."""

import random
from collections import defaultdict

import pytest

from tidewater.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id bigint, text string, part string, digit int"


def grouped(rows):
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[text or ""].append(doc_id)
    keep = {t: max((i for i in found if i is not None), default=None) for t, found in ids.items()}
    return sorted((str(i), str(keep[t or ""]), len(ids[t or ""]), i == keep[t or ""]) for i, t, *_ in rows)


@pytest.mark.parametrize(("width", "growth"), [(1, 2), (3, 1), (64, 64)])
def test_equal_texts_are_one_group(spark, width, growth):
    rng = random.Random(width)
    texts = ["", None, "a", "ä", "A", "a ", "a\n", "\0", "x" * 64, "x" * 65] + ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(150)]
    long = "".join(rng.choices("ab", k=30 if growth == 1 else 9000))
    texts += [long, long, long + "b", long[:-1] + "c", "c" + long[1:], long] + ["copy"] * 200
    ids = rng.sample(range(-500, 500), len(texts))
    rows = [(i, t, "own", 1) for i, t in zip(ids, texts)] + [(None, "a", None, None), (None, "alone", None, None), (600, "twice", None, 0), (600, "twice", None, 0)]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA), width=width, growth=growth).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == grouped(rows)


def test_repeated_ids_with_other_texts_stay_apart(spark):
    rows = [(1, "ab" + "x" * 5), (1, "cd" + "x" * 5)] * 2
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=2, growth=2)
    assert [r.group_size for r in found.collect()] == [2] * 4


def test_carried_columns_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "own", 5)], SCHEMA)
    assert exact_duplicates(docs, ["part", "digit"]).collect() == [(1, 1, 1, True, "own", 5)]
    assert exact_duplicates(docs.where("false")).count() == 0
