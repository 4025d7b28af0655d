"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int = 3) -> Column:
    """Fold number of a row, from the checksum of its key as text; the same at every data size."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most about ``rows`` rows, those with the smallest key hashes.

    The cut is found on the key column alone; rows that share the cut's hash all stay. A
    sample does not depend on partitioning or order, so a recomputed task sees the same rows.
    """
    mark = F.xxhash64(F.col(key))
    cut = df.select(mark.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(mark <= F.lit(cut)) if cut is not None else df.limit(0)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, from where a lost executor's part can be read again."""
    context = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` stored as Parquet in ``folder`` of the shared folder and read back; Spark then knows its size."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
