"""Writers read back from disk; readers honour their guards; plans keep their shape."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from taxilake.operators import writers
from taxilake.plans import interval, lake, warehouse
from taxilake.sources.files import read_drifting_parquet, widen
from taxilake.sources.paged_api import decode_records, pages_before_first_empty, read_pages
from taxilake.sources.tables import external_table
from pyspark.sql.types import DoubleType, IntegerType, StringType

SCHEMA = "k string, ts timestamp_ntz, v int, day date"


def _rows(spark, rows):
    return spark.createDataFrame([(k, ts, v, ts.date()) for k, ts, v in rows], SCHEMA)


def _t(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def test_replace_interval_keeps_outside_rows_and_reruns_cleanly(spark, scratch):
    path = os.path.join(scratch, "t")
    writers.overwrite(_rows(spark, [("a", _t(1), 1), ("b", _t(2, 5), 2), ("c", _t(3), 3)]), path, "day")
    new = _rows(spark, [("b2", _t(2, 6), 20)])
    for _ in range(2):
        writers.replace_interval(spark, new, path, "ts", "2024-03-02 00:00:00", "2024-03-02 12:00:00", "day")
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1), ("b2", 20), ("c", 3)]


def test_delete_insert_and_upsert(spark, scratch):
    path = os.path.join(scratch, "t")
    writers.overwrite(_rows(spark, [("a", _t(1), 1), ("b", _t(2), 2)]), path, "day")
    batch = _rows(spark, [("b", _t(2), 20), ("b", _t(2), 21), ("c", _t(3), 3)])
    writers.delete_insert(spark, batch, path, ["k"], "day")
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [
        ("a", 1), ("b", 20), ("b", 21), ("c", 3)]
    up = os.path.join(scratch, "u")
    writers.upsert(spark, _rows(spark, [("a", _t(1), 1), ("b", _t(2), 2)]), up, ["k"], "day")
    writers.upsert(spark, _rows(spark, [("b", _t(2), 9), ("d", _t(4), 4)]), up, ["k"], "day")
    assert sorted((r.k, r.v) for r in spark.read.parquet(up).collect()) == [("a", 1), ("b", 9), ("d", 4)]


def test_insert_only_merge_keeps_batch_repeats_and_ignores_reloads(spark, scratch):
    path = os.path.join(scratch, "t")
    batch = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "key string, v int")
    for _ in range(2):
        writers.insert_new_keys(spark, batch, path, "key")
    assert spark.read.parquet(path).count() == 3


def test_new_columns_are_null_in_old_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    writers.upsert(spark, _rows(spark, [("a", _t(1), 1)]), path, ["k"], "day")
    wider = _rows(spark, [("b", _t(2), 2)]).withColumn("extra", F.lit("e"))
    writers.upsert(spark, wider, path, ["k"], "day")
    got = sorted((r.k, r.extra) for r in writers.read_table(spark, path, merge_schema=True).collect())
    assert got == [("a", None), ("b", "e")]


def test_interval_backfill_reruns_change_nothing(spark, sf001):
    once = interval.open_pipeline(spark, sf001, "once")
    once.run("2024-02-01 00:00:00", "2024-04-01 00:00:00")
    monthly = interval.open_pipeline(spark, sf001, "monthly")
    for _ in range(2):
        for start, end in interval.month_intervals("2024-02", "2024-03"):
            monthly.run(start, end)
    for table in ("yellow_trips", "green_trips", "fhv_trips"):
        assert sorted(monthly.staged(table).collect(), key=repr) == sorted(once.staged(table).collect(), key=repr)
    assert sorted(monthly.report_table().collect(), key=repr) == sorted(once.report_table().collect(), key=repr)


def test_incremental_fact_adds_only_newer_trips(spark, sf001):
    out = warehouse.incremental_trip_fact_job(spark, sf001)
    inputs = warehouse.load_inputs(spark, sf001)
    early = dict(inputs)
    for svc in ("green", "yellow"):
        early[svc] = inputs[svc].filter(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1) <= "2024-06")
    first = warehouse.build_fact(early)
    newest = first.agg(F.max("pickup_datetime")).first()[0]
    expected = first.unionByName(warehouse.build_fact(inputs).filter(F.col("pickup_datetime") > F.lit(newest)))
    assert sorted(out.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_fact_contract_passes_and_blocks_mismatch(spark, sf001, scratch):
    rows = warehouse.fact_contract_check_job(spark, sf001).collect()
    assert len(rows) == 27 and all(r.status == "pass" for r in rows)
    fact = warehouse.build_fact(warehouse.load_inputs(spark, sf001)).withColumn("vendor_id", F.col("vendor_id")
                                                                              .cast("long"))
    with pytest.raises(Exception):
        warehouse.write_fact(spark, fact, os.path.join(scratch, "fact"))


def test_partitioned_copy_needs_day_bounds_and_prunes(spark, sf001, scratch):
    path = os.path.join(scratch, "by_day")
    lake.write_partitioned_clustered(spark.read.parquet(os.path.join(sf001, "yellow_tripdata.parquet")), path)
    with pytest.raises(ValueError):
        lake.read_day_partitions(spark, path, None, "2024-03-15")
    df = lake.read_day_partitions(spark, path, "2024-03-01", "2024-03-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    plain = lake.distinct_vendors(spark.read.parquet(os.path.join(sf001, "yellow_tripdata.parquet")),
                                  "2024-03-01", "2024-03-15")
    assert lake.distinct_vendors(df, "2024-03-01", "2024-03-15", "dropoff_date").first() == plain.first()


def test_four_files_exactly(spark, sf001, scratch):
    path = os.path.join(scratch, "four")
    lake.write_n_files(spark.read.parquet(os.path.join(sf001, "yellow_tripdata.parquet")), path, 4)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 4


def test_pages_stop_at_first_empty_page(spark, scratch):
    # Made-up endpoint pages: page 3 is empty, page 5 is a stale page that must be ignored.
    bodies = {1: [{"vendor_name": "A", "tip_amt": 1.0}], 2: [{"vendor_name": "B"}], 3: [],
              5: [{"vendor_name": "STALE"}]}
    pages = spark.createDataFrame([(p, json.dumps(b)) for p, b in bodies.items()], "page long, body string")
    assert sorted(r.page for r in pages_before_first_empty(pages).collect()) == [1, 2]


@pytest.mark.parametrize("missing,expected", [([], 9), ([4], 3), ([1], 0), ([8], 7)])
def test_an_endpoint_is_read_up_to_its_first_gap(spark, scratch, missing, expected):
    # Made-up endpoint: nine pages with records, an empty one, and two stale pages behind it.
    for page in range(1, 13):
        if page not in missing:
            with open(os.path.join(scratch, f"{page}.json"), "w") as f:
                json.dump([] if page == 10 else [{"vendor_name": f"v{page}"}], f)
    pages = read_pages(spark, f"file://{scratch}/{{page}}.json", os.path.join(scratch, "pages"), per_task=2)
    assert sorted(r.page for r in pages.collect()) == list(range(1, expected + 1))
    assert sorted(r.vendor_name for r in decode_records(pages).collect()) == [f"v{k}" for k in range(1, expected + 1)]


def test_an_external_table_is_found_by_name_and_pruned(spark, scratch):
    path = os.path.join(scratch, "files")
    _rows(spark, [(f"k{d}", _t(d), d) for d in range(1, 6)]).write.partitionBy("day").parquet(path)
    name = external_table(spark, path, "trips_in_place")
    day = spark.newSession().table(name).where("day = date'2024-03-02'")
    assert [r.k for r in day.collect()] == ["k2"]
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().executedPlan().toString()
    _rows(spark, [("k9", _t(9), 9)]).write.mode("append").partitionBy("day").parquet(path)
    assert external_table(spark, path, "trips_in_place") == name and spark.table(name).count() == 6


def test_drifting_schemas_widen_and_fill(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    spark.createDataFrame([(1, 2)], "x int, n int").write.parquet(a)
    spark.createDataFrame([(3, 4.5, 0.0)], "x int, n double, extra double").write.parquet(b)
    got = read_drifting_parquet(spark, [a, b])
    assert got.dtypes == [("x", "int"), ("n", "double"), ("extra", "double")]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2.0, None), (3, 4.5, 0.0)]
    with pytest.raises(TypeError):
        widen(IntegerType(), StringType(), "x")
    assert widen(IntegerType(), DoubleType(), "x") == DoubleType()


def test_warehouse_plan_broadcasts_lookups_and_limits_dedup(spark, sf001):
    mart = warehouse.monthly_zone_revenue(warehouse.build_fact(warehouse.load_inputs(spark, sf001)))
    mart.write.format("noop").mode("overwrite").save()
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    enriched = warehouse.build_enriched(warehouse.load_inputs(spark, sf001))
    assert "WindowGroupLimit" in enriched._jdf.queryExecution().executedPlan().toString()


def test_jdbc_round_trip_keeps_text(spark, sf001):
    got = lake.write_trips_jdbc_job(spark, sf001)
    src = spark.read.parquet(os.path.join(sf001, "green_tripdata.parquet")).filter(
        F.col("source_file") == "green_tripdata_2024-11.csv.gz")
    assert got.dtypes == src.dtypes
    assert sorted(got.collect(), key=repr) == sorted(src.collect(), key=repr)


def test_publication_counts_match(spark, sf001):
    rows = lake.publish_to_lake_job(spark, sf001).collect()
    assert rows and all(r.source_rows == r.published_rows for r in rows)


@pytest.mark.parametrize("rows,tasks,sizes", [(10, 3, [2, 2, 3, 3]), (40, 40, [10] * 4), (2, 1, [1, 1]), (0, 2, [0])])
def test_a_fixed_number_of_files_needs_no_shuffle(spark, scratch, monkeypatch, rows, tasks, sizes):
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, *a, **k: plans.append(w._df._jdf.queryExecution().executedPlan().toString()) or write(w, *a, **k))
    lake.write_n_files(spark.range(0, rows, 1, tasks), f"{scratch}/t", 4)
    back = spark.read.parquet(f"{scratch}/t")
    assert sorted(r.id for r in back.collect()) == list(range(rows)) and not any("Exchange" in p for p in plans)
    assert sorted(spark.read.parquet(f).count() for f in back.inputFiles()) == sizes
