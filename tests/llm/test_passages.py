"""Repeated passages: planted ones are found and cut, everything else stays."""

import random

import numpy as np
import pytest

from tidewater.llm.passages import best_chains, cut_passages, repeated_passages
from tidewater.llm.shared_runs import SHARE, SHORT, SHORT_RUN, WHOLE_RUNS, linked, pack, shared_runs, unpack
from tidewater.llm.word_hashes import as_bytes, hash_words, run_hashes, word_spans

SCHEMA = "doc_id bigint, text string, n_chars int, spans string"


def words(rng, n):
    return [f"w{rng.randrange(10**7)}" for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, None if t is None else len(t), "own") for i, t in texts.items()], SCHEMA)


def test_exact_edited_and_periodic_passages(spark):
    rng = random.Random(3)
    passage, other = words(rng, 60), words(rng, 30)
    edited = passage[:20] + ["changed"] + passage[21:40] + passage[42:]
    periodic = ["round", "and", "about"] * 40
    texts = {
        1: " ".join(words(rng, 70) + passage + words(rng, 5)),
        2: " ".join(words(rng, 9) + passage + words(rng, 50)),
        3: " ".join(words(rng, 30) + edited),
        4: " ".join(other + words(rng, 80)),
        5: " ".join(words(rng, 80) + other),  # too short to count
        6: " ".join(words(rng, 10) + periodic),
        7: " ".join(periodic + words(rng, 10)),
        8: None,
        9: "",
        10: "one two",
        11: " ".join(words(rng, 30_000)),
    }
    found = {(r.doc_id, r.other_id): r for r in repeated_passages(table(spark, texts)).collect()}
    assert set(found) == {(2, 1), (3, 1), (7, 6)}
    exact, fuzzy = found[2, 1], found[3, 1]
    assert (exact.start, exact.end, exact.other_start, exact.other_end, exact.equal_words) == (9, 69, 70, 130, 60)
    assert (fuzzy.start, fuzzy.end, fuzzy.equal_words) == (30, 88, 57)

    kept = {r.doc_id: r for r in cut_passages(table(spark, texts), repeated_passages(table(spark, texts))).collect()}
    assert set(kept) == set(texts)
    assert {i for i in texts if kept[i].text != texts[i]} == {2, 3, 7}
    assert kept[2].text.split() == texts[2].split()[:9] + texts[2].split()[69:]
    assert kept[2].n_chars == len(kept[2].text) and kept[8].n_chars is None and kept[2].spans == "own"


def test_a_document_of_repeats_alone_goes(spark):
    text = " ".join(words(random.Random(1), 100))
    docs = table(spark, {1: text, 2: text})
    assert [r.doc_id for r in cut_passages(docs, repeated_passages(docs)).collect()] == [1]


def test_no_documents(spark):
    docs = table(spark, {1: "a"}).where("false")
    assert repeated_passages(docs).count() == 0
    assert cut_passages(docs, repeated_passages(docs)).count() == 0


def test_chains_rise_in_both_texts():
    places, others = [0, 10, 20, 30, 40], [100, 110, 5, 130, 140]
    assert best_chains(places, others) == [[(0, 100), (10, 110), (30, 130), (40, 140)]]
    assert best_chains([0, 500], [0, 500]) == []  # too far apart
    assert best_chains([3, 3], [1, 8]) == []  # one place is matched once


def spans(spark, texts):
    return {(r.doc_id, r.other_id, r.start, r.end) for r in repeated_passages(table(spark, texts)).collect()}


def test_every_passage_of_a_pair_is_found(spark):
    rng = random.Random(5)
    header, footer, moved = words(rng, 60), words(rng, 60), words(rng, 60)
    texts = {
        1: " ".join(header + words(rng, 100) + footer + words(rng, 20) + moved),
        2: " ".join(header + words(rng, 100) + footer),
        3: " ".join(header + words(rng, 30) + moved + words(rng, 30) + footer),
    }
    assert spans(spark, texts) == {(2, 1, 0, 60), (2, 1, 160, 220), (3, 1, 0, 60), (3, 1, 90, 150), (3, 1, 180, 240)}


def test_a_passage_whose_parts_are_in_earlier_documents_is_found_whole(spark):
    rng = random.Random(9)
    texts = {}
    for k in range(0, 400, 10):
        passage = words(rng, 60)
        texts |= {k + i: " ".join(words(rng, 20) + passage[12 * i : 12 * i + 12] + words(rng, 20)) for i in range(5)}
        texts |= {k + 5: " ".join(passage + words(rng, 20)), k + 7: " ".join(words(rng, 20) + passage)}
        texts[k + 6] = " ".join(words(rng, 20) + passage[:30] + words(rng, 20))
    assert spans(spark, texts) == {(k + 7, k + 5, 20, 80) for k in range(0, 400, 10)}


def test_every_copy_within_a_document_is_found(spark):
    rng = random.Random(2)
    passage = words(rng, 64)
    edited = [f"{w}x" if i % 16 == 15 else w for i, w in enumerate(passage)]
    texts = {
        1: " ".join(words(rng, 30) + passage),
        2: " ".join(passage + words(rng, 40) + passage),
        3: " ".join(edited[:63] + words(rng, 40) + edited[:63]),
        4: " ".join(["word"] * 60),
        5: " ".join(["word"] * 3000),
    }
    found = spans(spark, texts)
    assert {(i, a, b) for i, _, a, b in found if i < 4} == {(2, 0, 64), (2, 104, 168), (3, 0, 63), (3, 103, 166)}
    assert {w for i, _, a, b in found if i == 5 for w in range(a, b)} == set(range(3000))


def test_heavily_edited_passages_are_found(spark):
    rng = random.Random(4)
    texts = {}
    for k in range(0, 400, 2):
        passage = words(rng, 100)
        edited = [f"{w}x" if i % 6 == 5 else w for i, w in enumerate(passage)]
        texts |= {k: " ".join(words(rng, 20) + passage), k + 1: " ".join(edited + words(rng, 20))}
    found = spans(spark, texts)
    assert {(i, j) for i, j, _, _ in found} == {(k + 1, k) for k in range(0, 400, 2)}
    assert all(b - a > 90 for _, _, a, b in found)


@pytest.mark.parametrize(("size", "every"), [(60, 8), (100, 12), (60, 5)])
def test_edited_passages_whose_parts_other_documents_hold(spark, size, every):
    """Four documents before the original and four behind it hold a quarter of the passage each."""
    rng = random.Random(size + every)
    texts, edited = {}, {}
    for k in range(0, 500, 10):
        passage, quarter = words(rng, size), size // 4
        parts = [words(rng, 20) + passage[quarter * i : quarter * i + quarter] + words(rng, 20) for i in range(4)]
        changed = [f"{w}x" if i % every == every - 1 else w for i, w in enumerate(passage)]
        whole = [words(rng, 20) + p + words(rng, 20) for p in (passage, changed)]
        texts |= {k + i: " ".join(t) for i, t in enumerate([*parts, whole[0], *parts, whole[1]])}
        edited[k + 9] = k + 4
    found = {(i, j) for i, j, a, b in spans(spark, texts) if b - a >= 50}
    assert len(found & set(edited.items())) >= 47


def test_an_edited_passage_is_found_though_many_documents_hold_its_parts(spark):
    """Ten documents before the original and ten behind it hold each quarter of the passage."""
    rng = random.Random(12)
    texts, edited = {}, {}
    for k in range(0, 2000, 100):
        passage = words(rng, 60)
        parts = [" ".join(words(rng, 20) + passage[15 * (i % 4) : 15 * (i % 4) + 15] + words(rng, 20)) for i in range(80)]
        changed = [f"{w}x" if i % 8 == 7 else w for i, w in enumerate(passage)]
        texts |= {k + i: t for i, t in enumerate(parts[:40])} | {k + 50 + i: t for i, t in enumerate(parts[40:])}
        texts |= {k + 45: " ".join(words(rng, 20) + passage), k + 95: " ".join(changed + words(rng, 20))}
        edited[k + 95] = k + 45
    found = {(i, j) for i, j, a, b in spans(spark, texts) if b - a >= 50}
    assert found == set(edited.items())


def test_a_popular_run_is_matched_with_few_holders():
    runs = np.zeros(5000, SHORT_RUN)
    runs["hash"], runs["doc"], runs["around"] = 7, np.random.default_rng(1).permutation(5000), np.arange(5000) % 251
    matches, needed = linked(runs)
    assert set(matches["doc"].tolist()) == set(range(1, 5000)) and len(matches) <= 4 * 5000
    assert (matches["other"] < matches["doc"]).all() and sorted(runs["doc"][needed].tolist()) == [0, 1, 4998, 4999]


def test_packed_runs_are_read_back():
    rng = np.random.default_rng(2)
    runs = np.zeros(100, WHOLE_RUNS)
    runs["hash"], runs["doc"], runs["count"] = rng.integers(1 << 40, size=100), -np.arange(100), rng.integers(1, 9, 100)
    codes = rng.integers(256, size=runs["count"].sum()).astype("u1")
    part = rng.integers(5, size=100)
    rows = pack(runs, part, 1, codes)
    assert [r[0] for r in rows] == [0, 1, 2, 3, 4]
    for number, _, n, data, own in rows:
        assert (unpack(WHOLE_RUNS, n, data) == runs[part == number]).all()
        assert own == codes[np.repeat(part == number, runs["count"])].tobytes()


def test_a_whole_passage_is_found_though_an_earlier_document_has_all_its_frequent_runs(spark):
    """The passage has two runs that many documents hold, and one that tells its original from the others."""
    rng = random.Random(21)

    def grown(text, n, looked_up=()):
        """``text`` with ``n`` more words, of which only the runs that begin at the given places are looked up."""
        while n:
            more = [*text, *words(rng, 1)]
            hashes = run_hashes(hash_words(*spelled(more)), SHORT)
            if len(more) < SHORT or (hashes[-1] < SHARE * 2**64) == (len(more) - SHORT in looked_up):
                text, n = more, n - 1
        return text

    def spelled(text):
        data = as_bytes(" ".join(text))
        return data, *word_spans(data)

    texts, edited = {}, {}
    for k in range(0, 500, 50):
        passage = grown([], 60, (5, 25, 45))
        frequent = passage[5:9], passage[45:49]
        both = grown(grown(grown([], 5) + frequent[0], 36) + frequent[1], 11)
        parts = [" ".join(words(rng, 20) + frequent[i % 2] + words(rng, 20)) for i in range(20)]
        changed = [f"{w}x" if i in (2, 12, 20, 32, 40, 52) else w for i, w in enumerate(passage)]
        texts |= {k: " ".join(both)} | {k + 1 + i: t for i, t in enumerate(parts[:10])} | {k + 21 + i: t for i, t in enumerate(parts[10:])}
        texts |= {k + 15: " ".join(passage), k + 40: " ".join(changed)}
        edited[k + 40] = k + 15
    assert {(i, j) for i, j, a, b in spans(spark, texts) if b - a >= 50} == set(edited.items())


def test_packed_rows_follow_the_text_rather_than_the_partitions(spark):
    rng = random.Random(22)
    docs = table(spark, {i: " ".join(words(rng, 50) + ["the", "same", "few", "words"] * 3) for i in range(200)}).select("doc_id", "text")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        assert shared_runs(docs, 50, 40).count() <= 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
