"""Stored files that change as a whole: compacted buckets and merged tables, stopped and run again."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.streaming import compaction, versions
from tidewater.streaming.compaction import compact_buckets, read_buckets, replaced_files
from tidewater.streaming.versions import MergedTable

HOURS = ["2026-03-02_07", "2026/03 ö:%", "20260302"]


def small_files(spark, folder, start=0, rows=90):
    """Three files in each bucket, with a null and a repeated value among the records."""
    label = F.element_at(F.array(*map(F.lit, HOURS)), (F.col("id") % 3 + 1).cast("int"))
    df = spark.range(start, start + rows, 1, 3).select(F.when(F.col("id") % 7 > 0, (F.col("id") % 50).cast("string")).alias("value"), label.alias("dt"))
    df.write.mode("append").partitionBy("dt").parquet(folder)
    return Counter(map(tuple, df.collect()))


def held(spark, folder):
    rows = read_buckets(spark, folder, "value string, dt string").collect()
    return Counter((r.value, r.dt) for r in rows), {dt: len({r.file for r in rows if r.dt == dt}) for dt in HOURS}


def compact(spark, folder, **options):
    return compact_buckets(spark, folder, schema="value string, dt string", **options)


def test_small_files_become_one_and_stay_readable(spark, scratch):
    want = small_files(spark, scratch)
    assert held(spark, scratch) == (want, dict.fromkeys(HOURS, 3))
    assert compact(spark, scratch) == 3
    assert held(spark, scratch) == (want, dict.fromkeys(HOURS, 1))
    assert compact(spark, scratch) == 0
    assert replaced_files(spark, scratch).count() == 9
    # whoever reads the folder itself still finds every record once
    assert Counter(map(tuple, spark.read.schema("value string, dt string").parquet(scratch).collect())) == want
    want += small_files(spark, scratch, start=90, rows=5)
    assert held(spark, scratch)[0] == want and compact(spark, scratch) == 3
    assert held(spark, scratch) == (want, dict.fromkeys(HOURS, 1))


def test_a_large_bucket_keeps_several_files(spark, scratch):
    want = small_files(spark, scratch)
    total = spark.read.parquet(scratch).select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    assert compact(spark, scratch, target_bytes=total // 3 * 2 // 3) == 3
    assert held(spark, scratch) == (want, dict.fromkeys(HOURS, 2))


@pytest.mark.parametrize("step", ["before the list", "within the list"])
def test_an_interrupted_run_changes_nothing(spark, scratch, monkeypatch, step):
    want = small_files(spark, scratch)

    def stopped(valid, folder):
        if step == "within the list":  # files are there, but not the mark that they are all
            valid.where("not replaced").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/1")
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "publish", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        compact(spark, scratch)
    monkeypatch.undo()
    assert held(spark, scratch) == (want, dict.fromkeys(HOURS, 3))
    assert compact(spark, scratch) == 3 and held(spark, scratch) == (want, dict.fromkeys(HOURS, 1))


def merged(spark, path, buckets=4):
    rows = spark.createDataFrame([], "id bigint, at int, name string")
    return MergedTable(spark, path, rows.schema, "id", "at", buckets), lambda *r: spark.createDataFrame(list(r), rows.schema)


def test_the_last_row_of_a_key_stays_whatever_comes_again(spark, scratch):
    table, rows = merged(spark, scratch)
    assert not table.exists and table.read().count() == 0
    first = rows((1, 5, "a"), (1, 7, "b"), (2, 1, None))
    table.merge(first)
    table.merge(rows((2, 3, "c"), (3, 1, "d")))
    want = {(1, 7, "b"), (2, 3, "c"), (3, 1, "d")}
    for again in (first, rows((2, 2, "old")), rows(), first):
        table.merge(again)
        assert sorted(map(tuple, table.read().collect())) == sorted(want)
    other, _ = merged(spark, scratch)  # another run goes on with the stored table
    other.merge(rows((1, 8, "e")))
    assert (1, 8, "e") in set(map(tuple, table.read().collect()))


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch, monkeypatch):
    table, rows = merged(spark, scratch)
    table.merge(rows(*[(i, 1, "x") for i in range(40)]))
    before = table._folders()
    table.merge(rows((5, 2, "y")))
    after = table._folders()
    assert len(before) == 4 and sum(before[b] != after[b] for b in before) == 1

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "publish", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        table.merge(rows((5, 3, "z")))
    assert table.read().where("id = 5").collect() == [(5, 2, "y")]


def test_replaced_folders_of_the_same_run_are_deleted_later(spark, scratch):
    table, rows = merged(spark, scratch, buckets=1)
    for at in range(7):
        table.merge(rows((1, at, "x")))
    folders = spark.read.parquet(*[f"{scratch}/versions/{n}" for n in range(1, 8)]).select("folder").distinct().collect()
    fs = spark._jvm.org.apache.hadoop.fs.Path(scratch).getFileSystem(spark._jsc.hadoopConfiguration())
    left = [f for (f,) in folders if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f))]
    assert len(folders) == 7 and len(left) == 4 and table.read().collect() == [(1, 6, "x")]
