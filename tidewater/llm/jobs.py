"""Jobs that apply the text operators to the tables of a data folder."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe_automaton, exact_duplicates, language_codes, near_duplicates, outliers, packing, passages, quality_model, token_store, vector_codes
from tidewater.llm.common import fold, tokenizer_file, written
from tidewater.session import new_job_dir
from tidewater.sources.tables import read_table


#: Rows of this fold are held out: no model learns from them.
_HELD_OUT = 1


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document; one document of each class is kept."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more of all documents that an earlier document has as well."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a network trained on the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality_model.fit_quality(docs.join(labels.where(fold("doc_id") != _HELD_OUT), "doc_id"))
    return quality_model.score_quality(docs, model).select(
        "doc_id",
        (fold("doc_id") == _HELD_OUT).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the languages outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = language_codes.fit_languages(docs.where(fold("doc_id") != _HELD_OUT))
    return language_codes.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id") == _HELD_OUT).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_ambiguous"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 1024 ids, with a checksum of each."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token store in the shared folder and read them back."""
    folder = new_job_dir(spark, "token-store")
    token_store.write_token_store(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the merge automaton and decode it again; digests of both."""
    coded = bpe_automaton.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the fixed quality rules and the outlier test on every document."""
    return outliers.reject_outliers(read_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document; that with the largest id stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text", digest.alias("text_sha256")), ["text_sha256"])


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    rows, codebooks = vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings"), carry=["label"])
    folder = new_job_dir(spark, "embedding-codes")
    coded = written(rows, f"{folder}/codes")
    labels = written(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), f"{folder}/labels")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
