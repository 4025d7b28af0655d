"""Table snapshots read from a database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC as ``partitions`` parallel range scans of the numeric ``key``.

    Each task reads one stride of ``[lower, upper)``; rows outside the bounds still land in
    the first or last range, so nothing is lost. Credentials and driver come in
    ``properties`` (e.g. ``{"user": ..., "password": ..., "driver": ...}``).
    """
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
