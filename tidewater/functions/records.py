"""Record-shaping expressions: JSON text, default records, random ints, topic names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.util import as_col


def struct_to_json(*cols) -> Column:
    """JSON object text of the given columns (null fields are left out, UTF-8 kept as is)."""
    return F.to_json(F.struct(*[as_col(c) for c in cols]))


def sensor_record_json(sensor_id: str = "sensor_01", ts: int = 100, vc: int = 10) -> Column:
    """JSON text of a fixed sensor record ``{id, ts, vc}``."""
    return F.to_json(
        F.struct(
            F.lit(sensor_id).alias("id"),
            F.lit(ts).cast("bigint").alias("ts"),
            F.lit(vc).cast("int").alias("vc"),
        )
    )


def random_int(n: int = 100, seed: int = 0, *identity) -> Column:
    """Pseudo-random integer in ``[0, n)``.

    With identity columns (for messages: topic, partition, offset) the value is a seeded
    64-bit hash of the identity, so a replayed or restarted job draws the same number for
    the same record, whatever the partitioning. Without them it is ``rand(seed)``, which
    depends on the partition layout.
    """
    if identity:
        h = F.xxhash64(F.lit(seed), *[as_col(c) for c in identity])
        return F.pmod(h, F.lit(n)).cast("int")
    return F.floor(F.rand(seed) * n).cast("int")


def name_part(name, index: int, sep: str = ".") -> Column:
    """The ``index``-th (1-based) ``sep``-separated part of ``name``; null when missing."""
    parts = F.split(as_col(name), "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep, -1)
    return F.when(F.size(parts) >= index, F.try_element_at(parts, F.lit(index)))


# Default values of a student record: name, age, is_cool, db.
STUDENT_DEFAULTS = {"name": "zs", "age": 1, "is_cool": True, "db": 0.000001}


def default_student_columns() -> list[Column]:
    """Typed literal columns of the default student record."""
    d = STUDENT_DEFAULTS
    return [
        F.lit(d["name"]).cast("string").alias("name"),
        F.lit(d["age"]).cast("int").alias("age"),
        F.lit(d["is_cool"]).cast("boolean").alias("is_cool"),
        F.lit(d["db"]).cast("double").alias("db"),
    ]
