"""Quality and language models: accuracy on rows they didn't learn from, and odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import jobs
from tidewater.llm.language_codes import codewords, fit_languages, identify_languages
from tidewater.llm.quality_model import ByteConvNet, fit_quality, score_quality

SCHEMA = "doc_id bigint, text string, quality_score string, lang_pred int"
ODD = [None, "", "\x00", "123 !?", "é", "word " * 40_000, "word " * 40_000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(ODD)], SCHEMA)


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.document_quality(spark, folder).cache()
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scored.where("score between 0 and 1 and predicted = cast(score >= 0.5 as int)").count() == scored.count()
    held = scored.where("held_out").join(labels, "doc_id")
    by_label = {r["quality"]: r["right"] for r in held.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert by_label[1] > 0.97 and by_label[0] > 0.8


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_a_score_covers_the_whole_text_and_nothing_else():
    rng = np.random.default_rng(0)
    net = ByteConvNet(rng.normal(size=(256, 4)), rng.normal(size=(32, 6)), np.zeros(6), rng.normal(size=6), 0.1, 4)
    data = np.frombuffer(rng.bytes(70_001), np.uint8)
    padded = np.append(data, np.zeros(7, np.uint8))
    answers = np.stack([net.embedding[padded[i : i + 8]].ravel() @ net.filters for i in range(0, len(data), 4)])
    assert np.allclose(net.pool(data)[0], np.maximum(answers.max(axis=0), 0))


def test_odd_texts_and_taken_names(spark, odd):
    labelled = spark.createDataFrame([(1, "good text here", 1), (2, "bad&& text&&", 0), (3, None, 1), (4, "x", None), (4, "x", 7)], "doc_id bigint, text string, quality int")
    rows = score_quality(odd, fit_quality(labelled)).orderBy("doc_id").collect()
    assert len(rows) == len(ODD) and all(0 <= r.quality_score <= 1 for r in rows) and {r.lang_pred for r in rows} == {1}
    assert rows[0].quality_score == rows[1].quality_score and rows[5].quality_score == rows[6].quality_score
    assert score_quality(odd, fit_quality(labelled.where("false"))).select("quality_score").distinct().count() == 1
    languages = spark.createDataFrame([(1, "the cat", "en"), (2, "der Hund", "de"), (3, "le chien", "fr"), (4, "42", "fr"), (5, "x", None)], "doc_id bigint, text string, lang string")
    model = fit_languages(languages)
    found = identify_languages(odd, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found][:4] == ["und"] * 4 and found[4].lang_pred in model.languages == ["de", "en", "fr"]
    assert {r.lang_pred for r in identify_languages(odd, fit_languages(languages.where("false"))).collect()} == {"und"}
    assert identify_languages(odd.where("false"), model).count() == 0 == score_quality(odd.where("false"), fit_quality(labelled)).count()


def test_rare_languages_are_learned(spark):
    rows = [(i, f"the cat {i}", "en") for i in range(2000)] + [(2000, "le chien", "fr"), (2001, "der Hund " * 5000, "de")]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert fit_languages(labelled, sample_docs=40).languages == ["de", "en", "fr"]


def test_codewords_stay_apart():
    for languages in (2, 4, 6, 9, 40):
        code = codewords(languages).astype(int)
        distance = (code.shape[1] - code @ code.T) // 2
        assert distance[~np.eye(languages, dtype=bool)].min() >= code.shape[1] // 4
