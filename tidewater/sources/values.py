"""Typed tables from literal records, and constant selects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def values_table(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A typed table of literal records (for examples and small lookup tables)."""
    return spark.createDataFrame(list(rows), schema)


def select_constant(spark: SparkSession, expression: str = "1") -> DataFrame:
    """``SELECT <expression>`` with no ``FROM``; Catalyst folds it to a one-row local relation."""
    return spark.sql(f"SELECT {expression}")
