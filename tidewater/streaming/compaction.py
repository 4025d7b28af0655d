"""Merge the many small files of a bucketed file sink into few large ones.

A streaming sink leaves a file per task, bucket and micro-batch. ``compact_buckets`` rewrites the
buckets that have more files than their size needs, while the sink may go on writing. The new files
stand apart from the sink's, in a folder that plain readers pass over, and a list of the replaced
and the new files takes effect at once. So a reader finds each record once at any time, whether it
uses ``read_buckets`` or knows nothing of the compaction. Small files are not deleted: once every
reader uses ``read_buckets``, those that ``replaced_files`` names may go.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.streaming.versions import newest_version, publish

_OWN, _PLACE, _NEEDED = "_compacted", "_tw_place", "_tw_needed"


def _listed(df: DataFrame) -> list[str]:
    return [f.replace("file:///", "file:/", 1) for f in df.inputFiles()]


def replaced_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` of each small file in ``folder`` whose records are in a larger one."""
    valid = newest_version(spark, f"{folder}/{_OWN}/versions")
    return spark.createDataFrame([], "file string") if valid is None else valid.where("replaced").select("file")


def _placed(spark: SparkSession, folder: str, schema: T.StructType | None, place: str) -> DataFrame:
    """Each record once, with the path and size of its file and its row number there as struct ``place``."""
    plain = spark.read.schema(schema).parquet(folder) if schema else spark.read.parquet(folder)
    told = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.row_index").alias(place)
    valid = newest_version(spark, f"{folder}/{_OWN}/versions")
    if valid is None:
        return plain.select("*", told)
    listed = {r.file: r.replaced for r in valid.collect()}
    small, large = [f for f in _listed(plain) if f not in listed], [f for f, gone in listed.items() if not gone]
    parts = []
    for base, files in ((folder, small), (f"{folder}/{_OWN}/data", large)):
        if files:
            rows = spark.read.schema(plain.schema).option("basePath", base).parquet(*map(unquote, files))
            parts.append(rows.select(*plain.columns, told))
    return reduce(DataFrame.unionByName, parts)


def read_buckets(spark: SparkSession, folder: str, schema: T.StructType | None = None, file: str = "file") -> DataFrame:
    """The records of a bucketed sink of Parquet files, with the path of the ``file`` that holds each.

    Pass ``schema`` to keep bucket labels as text where they look like dates or numbers.
    """
    return _placed(spark, folder, schema, _PLACE).withColumn(file, F.col(_PLACE)["file_path"]).drop(_PLACE)


def compact_buckets(spark: SparkSession, folder: str, by: str = "dt", target_bytes: int = 128 << 20, schema: T.StructType | None = None) -> int:
    """Rewrite the buckets of ``folder`` that have more files than needed at ``target_bytes`` each; returns their number.

    A bucket's records are dealt evenly over its new files, by a hash of their old place, so that a
    repeated task writes the same records. Records without a bucket label stay where they are. A
    run that stops halfway changes nothing, and a second run finds nothing to do.
    """
    own = f"{folder}/{_OWN}"
    rows = _placed(spark, folder, schema, _PLACE)
    path, run = F.col(_PLACE)["file_path"], uuid.uuid4().hex
    files = rows.groupBy(by, path.alias("file")).agg(F.first(F.col(_PLACE)["file_size"]).alias("bytes"))
    needed = F.ceil(F.sum("bytes") / target_bytes).cast("int")
    full = files.groupBy(by).agg(F.count("*").alias("files"), needed.alias(_NEEDED)).where(F.col("files") > F.col(_NEEDED))
    full.select(by, _NEEDED).write.parquet(f"{own}/plans/{run}")
    plan = spark.read.schema(f"{by} {rows.schema[by].dataType.simpleString()}, {_NEEDED} int").parquet(f"{own}/plans/{run}")
    count = plan.where(F.col(by).isNotNull()).count()
    if not count:
        return 0
    share = F.pmod(F.xxhash64(path, F.col(_PLACE)["row_index"]), F.col(_NEEDED))
    dealt = rows.join(plan, by).withColumn("share", share).repartition(by, "share")
    dealt.drop(_PLACE, _NEEDED).write.partitionBy(by, "share").parquet(f"{own}/data/run={run}")
    fresh = [(f, False) for f in _listed(spark.read.parquet(f"{own}/data/run={run}"))]
    gone = rows.join(plan, by, "left_semi").select(path.alias("file")).distinct()
    valid = gone.withColumn("replaced", F.lit(True)).unionByName(spark.createDataFrame(fresh, "file string, replaced boolean"))
    before = newest_version(spark, f"{own}/versions")
    if before is not None:
        valid = valid.unionByName(before.join(gone, "file", "left_anti"))
    publish(valid, f"{own}/versions")
    return count
