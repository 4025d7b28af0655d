"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The schema comes from the Parquet footer; column pruning and filters that callers apply
    later are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, oldest file first.

    Files are taken in modification order; ``max_files_per_trigger`` bounds a micro-batch,
    otherwise each trigger takes everything that has landed.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
