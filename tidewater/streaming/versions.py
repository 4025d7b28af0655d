"""Stored data whose files change as a whole: readers see the old files or the new ones, never both.

A version is a small table that lists the valid files or folders. It counts once Spark has marked it
as completely written, so a job that stops anywhere leaves the version before it in force, and what
it had written is never read. One writer at a time may add versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Number of each version in ``folder``, and whether it is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = [s.getPath() for s in files.listStatus(path)]
    done = spark._jvm.org.apache.hadoop.fs.Path
    return {int(p.getName()): files.exists(done(p, "_SUCCESS")) for p in found if p.getName().isdigit()}


def newest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The list of the last complete version in ``folder``; None if there is none."""
    complete = [n for n, done in _versions(spark, folder).items() if done]
    return spark.read.parquet(f"{folder}/{max(complete)}") if complete else None


def publish(valid: DataFrame, folder: str) -> None:
    """Put the list ``valid`` in force as the next version in ``folder``."""
    number = max(_versions(valid.sparkSession, folder), default=0) + 1
    valid.coalesce(1).write.parquet(f"{folder}/{number}")


class MergedTable:
    """A stored table that holds the last row of every key, by ``order``.

    Keys are dealt into ``buckets``. A merge rewrites only the buckets that its rows fall into, and
    the new files replace the old ones in one step. Rows that were merged before change nothing, so
    a micro-batch can be repeated. ``buckets`` must stay the same for a stored table; choose it so
    that a bucket fits a few tasks.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: str, buckets: int = 32):
        self.spark, self.path, self.schema, self.key, self.order, self.buckets = spark, path, schema, key, order, buckets
        #: Folders that this object wrote and later replaced, by merge; readers may still be at work on the last ones.
        self._replaced: list[list[str]] = []
        self._made: set[str] = set()

    def _folders(self) -> dict[int, str]:
        valid = newest_version(self.spark, f"{self.path}/versions")
        return {} if valid is None else {r.bucket: r.folder for r in valid.collect()}

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    @property
    def exists(self) -> bool:
        return bool(self._folders())

    def read(self) -> DataFrame:
        """The table's rows as of its last complete merge."""
        return self._rows(list(self._folders().values()))

    def merge(self, rows: DataFrame) -> None:
        """Add ``rows``, which may hold a key several times; the one with the largest ``order`` stays."""
        names = self.schema.names
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        if not touched:
            return
        folders = self._folders()
        old = self._rows([folders[b] for b in touched if b in folders])
        last = old.unionByName(rows.select(names)).groupBy(self.key).agg(F.max_by(F.struct(*names), self.order).alias("last"))
        new = f"{self.path}/data/{uuid.uuid4().hex}"
        last.select("last.*").withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(new)
        fresh = {b: f"{new}/bucket={b}" for b in touched}
        publish(self.spark.createDataFrame(sorted((folders | fresh).items()), "bucket int, folder string"), f"{self.path}/versions")
        self._clean([folders[b] for b in touched if b in folders])
        self._made |= set(fresh.values())

    def _clean(self, replaced: list[str]) -> None:
        """Delete what this object wrote itself and replaced three merges ago."""
        self._replaced.append([f for f in replaced if f in self._made])
        for folder in self._replaced.pop(0) if len(self._replaced) > 3 else []:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(folder)
