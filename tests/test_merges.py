"""Merges and stream sinks on batches that are empty, lack a zone or meet stored rows. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxilake.functions.casts import lenient_code
from taxilake.operators import writers

ROWS = "k int, at timestamp_ntz, day date"


def _rows(spark, *rows):
    return spark.createDataFrame([(k, dt.datetime(2024, 3, d, 12), dt.date(2024, 3, d)) for k, d in rows], ROWS)


def test_a_day_recomputed_to_no_rows_is_emptied(spark, scratch):
    for aligned in (True, False):
        path = f"{scratch}/t{aligned}"
        writers.overwrite(_rows(spark, (1, 1), (2, 2)), path, "day")
        writers.replace_interval(spark, _rows(spark), path, "at", "2024-03-02", "2024-03-03", "day", aligned=aligned)
        assert [r.k for r in writers.read_table(spark, path).collect()] == [1]
    folder = spark._jvm.org.apache.hadoop.fs.Path(scratch)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    assert not [f for f in files if "staging" in f.getPath().getName()]


def test_empty_batches_change_nothing(spark, scratch):
    path = f"{scratch}/t"
    writers.overwrite(_rows(spark), path, "day")
    assert writers.read_table(spark, path).count() == 0
    writers.upsert(spark, _rows(spark, (1, 1)), path, ["k"], "day")
    writers.upsert(spark, _rows(spark), path, ["k"], "day")
    writers.delete_insert(spark, _rows(spark), path, ["k"], "day")
    assert [r.k for r in writers.read_table(spark, path).collect()] == [1]


def test_delete_insert_moves_the_last_row_out_of_a_partition(spark, scratch):
    path = f"{scratch}/t"
    writers.overwrite(_rows(spark, (1, 1)), path, "day")
    writers.delete_insert(spark, _rows(spark, (1, 2)), path, ["k"], "day")
    assert [(r.k, r.day.day) for r in writers.read_table(spark, path).collect()] == [(1, 2)]


def test_code_text_must_be_a_number(spark):
    rows = spark.createDataFrame([("1",), ("1.0",), (" 2 ",), ("1d",), ("2f",), ("NaN",), (None,)], "c string")
    assert [r[0] for r in rows.select(lenient_code(F.col("c"))).collect()] == [1, 1, 2, None, None, None, None]
