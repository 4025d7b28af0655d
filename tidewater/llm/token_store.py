"""Token-id files whose documents are compressed one by one with a shared zstandard dictionary.

A store is a folder with three Parquet datasets:

* ``dictionary``  one row: the trained dictionary, its hash and the tokenizer's file name;
* ``blocks``      runs of documents in ascending ``doc_id`` order. ``payload`` holds one
  zstandard frame after another, and ``frame_offsets`` where each begins, so a single short
  document is read by slicing and decompressing its own frame;
* ``shards``      ids in each shard, from which a document's place in the whole stream follows.

Ids are serialized as little-endian unsigned 32-bit integers. Everything goes through Spark's
readers and writers, so a store may lie in any file system that Spark can reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.byte_bpe import encode_document, load_encoder
from tidewater.llm.common import bounded_sample

_BLOCK_SCHEMA = (
    "shard int, block int, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
    "token_offsets array<bigint>, frame_offsets array<bigint>, payload binary, dictionary_hash string"
)
_LONGS = pa.list_(pa.int64())
_BLOCK_FIELDS = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("first_doc_id", pa.int64()), ("last_doc_id", pa.int64())]
    + [(n, _LONGS) for n in ("doc_ids", "n_tokens", "token_offsets", "frame_offsets")]
    + [("payload", pa.binary()), ("dictionary_hash", pa.string())]
)
_DOC_SCHEMA = "shard int, doc_id bigint, shard_start bigint, n_tokens bigint, ids binary"
_DOC_FIELDS = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, sample_docs: int, size: int) -> bytes:
    """A dictionary trained on the id arrays of at most about ``sample_docs`` documents.

    Only the first 64 KB of a sampled array are training material; empty bytes when the sample
    is too small to train on, and frames are then compressed without a dictionary.
    """

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            ids = [encode_document(encoder, t.as_py(), end_id).tobytes()[: 1 << 16] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    rows = bounded_sample(docs, "doc_id", sample_docs).select("text").limit(2 * sample_docs).mapInArrow(serialize, "ids binary").collect()
    try:
        return zstandard.train_dictionary(size, sorted(bytes(r.ids) for r in rows), k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    sample_docs: int = 1000,
    dictionary_size: int = 65536,
    level: int = 3,
    block_bytes: int = 1 << 20,
) -> None:
    """Encode all of ``docs`` and write them as a new store in ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts hold
    the end id alone. Rows that repeat a ``doc_id`` are all kept, in order of their text; a null
    ``doc_id`` comes first. An empty table gives a store without blocks. Documents are sorted by
    range, so a shard is one task's run of consecutive ids; a shard is written in blocks of about
    ``block_bytes``, which is all that a task holds.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, end_id, sample_docs, dictionary_size)
    digest = dictionary_hash(dictionary)
    spark.createDataFrame([(digest, dictionary)], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=level, dict_data=shared).compress
        shard, block, tokens, held = TaskContext.get().partitionId(), 0, 0, 0
        ids, counts, starts, frames = [], [], [], []

        def ready() -> pa.RecordBatch:
            offsets = np.cumsum([0] + [len(f) for f in frames]).tolist()
            row = (shard, block, ids[0], ids[-1], ids, counts, starts, offsets, b"".join(frames), digest)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK_FIELDS)], schema=_BLOCK_FIELDS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                encoded = encode_document(encoder, text.as_py(), end_id)
                frame = compress(encoded.tobytes())
                ids.append(doc_id), counts.append(len(encoded)), starts.append(tokens), frames.append(frame)
                tokens += len(encoded)
                held += len(frame)
                if held >= block_bytes:
                    yield ready()
                    block, held = block + 1, 0
                    ids, counts, starts, frames = [], [], [], []
        if ids:
            yield ready()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    totals.withColumn("shard_offset", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/shards")


def read_token_store(spark: SparkSession, folder: str, which: Column | str | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before. ``which`` is a condition on the
    ``first_doc_id`` and ``last_doc_id`` of blocks, to skip blocks that can't hold what
    is looked for. Raises if a block was written with another dictionary than the store's.
    """
    head = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary = bytes(head.dictionary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != head.dictionary_hash:
                    raise ValueError(f"block {row['shard']}/{row['block']} needs dictionary {row['dictionary_hash']}")
                payload = memoryview(row["payload"])
                ids = [decompress(payload[a:b]) for a, b in pairwise(row["frame_offsets"])]
                columns = ([row["shard"]] * len(ids), row["doc_ids"], row["token_offsets"], row["n_tokens"], ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _DOC_FIELDS)], schema=_DOC_FIELDS)

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    if which is not None:
        blocks = blocks.where(which)
    rows = blocks.mapInArrow(read, _DOC_SCHEMA)
    shards = spark.read.schema("shard int, shard_tokens bigint, shard_offset bigint").parquet(f"{folder}/shards")
    return rows.join(shards, "shard").select("doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
