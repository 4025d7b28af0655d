"""Text statistics, outliers and fingerprints against plain Python, without Python in their plans."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import fingerprints
from tidewater.llm.fingerprints import compare_texts, paragraph_digests, peel, sketch
from tidewater.llm.outliers import reject_outliers, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def prose(rng, n, ending=""):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) + ending for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    texts = {i: prose(rng, rng.randrange(25, 300)) for i in range(200)}
    texts |= {i: prose(rng, 100, "&&&") for i in range(300, 306)}
    line = prose(rng, 9)
    odd = [None, "", " \n\t", "one", line + "\n" + line + "\n\n \n" + prose(rng, 200), "again " * 50, "a b c d e f g h " * 2 + prose(rng, 60), prose(rng, 30_000), "\xa0x y #*$%&|<>", prose(rng, 7)]
    return texts | {400 + i: t for i, t in enumerate(odd)}


def statistics(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_python(spark, texts):
    docs = spark.createDataFrame([(i, t, "xx", None, "own") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_statistics(docs).collect()}
    assert got == {i: statistics(t) for i, t in texts.items()}


def test_outliers_go_and_usual_texts_stay(spark, texts):
    docs = spark.createDataFrame([(i, t, "xx", None, "own") for i, t in texts.items()], SCHEMA)
    verdicts = reject_outliers(docs)
    got = {r.doc_id: r for r in verdicts.collect()}
    for i, text in texts.items():
        n, _, _, _, repeated = statistics(text)
        assert got[i].base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert got[i].distance is not None or got[i].base_failed
    assert all(got[i].kept for i in range(200)) and not any(got[i].kept for i in range(300, 306))
    assert not any(r.kept for r in got.values() if r.base_failed)
    assert not re.search("Python|Arrow|Pandas", verdicts._jdf.queryExecution().executedPlan().toString())
    assert reject_outliers(docs.where("false")).count() == 0


def test_junk_that_lies_together_does_not_pass_for_usual(spark):
    rng = random.Random(12)
    texts = [prose(rng, 100) for _ in range(700)] + [prose(rng, 100, "&&&") for _ in range(300)]  # junk made up for the test
    docs = spark.createDataFrame([(i, t, "xx", None, "own") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in reject_outliers(docs).where("kept").collect()} == set(range(700))


def paragraphs(text):
    return {x for x in (text or "").split("\n") if re.search(r"\S", x)}


def test_fingerprints_tell_how_alike_texts_are(spark):
    rng = random.Random(6)
    pool = [f"line {i}" for i in range(3000)]
    pairs = [(None, ""), ("", "a"), ("a\n\na", "a"), ("\n".join(pool), "\n".join(pool[5:])), ("\n".join(pool[:900]), "\n".join(pool[900:1500]))]
    pairs += [("\n".join(rng.sample(pool, rng.randrange(60))), "\n".join(rng.sample(pool[:80], rng.randrange(60)))) for _ in range(300)]
    frame = spark.createDataFrame([(i, a, b, "own") for i, (a, b) in enumerate(pairs)], "n int, a string, b string, likeness string")
    compared = compare_texts(frame, ["a", "b"], {"alike": ("a", "b")})
    seen = {}
    for r in compared.collect():
        own, other = paragraphs(r.a), paragraphs(r.b)
        assert r.alike == pytest.approx(len(own & other) / len(own | other) if own | other else 1.0)
        assert (len(r.alike_difference.left), len(r.alike_difference.right)) == (len(own - other), len(other - own))
        for text, print_ in ((own, r.a_fingerprint), (other, r.b_fingerprint)):
            assert seen.setdefault(frozenset(text), print_) == print_
        assert r.likeness == "own"
    assert len(set(seen.values())) == len(seen)
    assert not re.search("Python|Arrow|Pandas", compared._jdf.queryExecution().executedPlan().toString())


def test_texts_are_compared_even_if_no_sketch_can_be_peeled(spark, monkeypatch):
    stuck = F.lit(None).cast("struct<left:array<bigint>,right:array<bigint>>")
    monkeypatch.setattr(fingerprints, "peel", lambda *_: stuck)
    monkeypatch.setattr(fingerprints, "sketch", lambda digests, *_: sketch(digests))
    lines = [f"line {i}" for i in range(90)]
    frame = spark.createDataFrame([("\n".join(lines[:60]), "\n".join(lines[30:]))], "a string, b string")
    found = compare_texts(frame, ["a", "b"], {"alike": ("a", "b")}).first()
    assert found.alike == pytest.approx(1 / 3)
    assert (len(found.alike_difference.left), len(found.alike_difference.right)) == (30, 30)


def test_an_overfull_sketch_fails_rather_than_errs(spark):
    digests = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.xxhash64(i)).alias("many"), paragraph_digests_of_nothing().alias("none"))
    assert digests.select(peel(sketch(F.col("many")), sketch(F.col("none"))).alias("p")).first().p is None


def paragraph_digests_of_nothing():
    return F.array().cast("array<bigint>")


def test_digests_of_repeated_and_blank_lines(spark):
    frame = spark.createDataFrame([("x\n \nx\ny",), (None,)], "t string")
    assert [len(r[0]) for r in frame.select(paragraph_digests("t")).collect()] == [2, 0]
