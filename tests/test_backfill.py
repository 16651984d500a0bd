"""Month-by-month backfills against one run over the whole range, and merges that write each partition once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from taxilake.operators import writers
from taxilake.plans import interval, monthly_loader
from taxilake.sources.files import FILE_SCHEMAS

STAGES = ("yellow_trips", "green_trips", "fhv_trips")


def _rows(df):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def test_monthly_backfill_equals_one_run(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    whole = interval.open_pipeline(spark, base)
    whole.run("2023-11-01 00:00:00", "2024-03-01 00:00:00")
    monthly = interval.open_pipeline(spark, base)
    months = interval.month_intervals("2023-11", "2024-02")
    monthly.backfill(months)
    reopened = interval.IntervalPipeline(spark, monthly.raw, monthly.payments, monthly.root)
    for _ in range(2):
        assert _rows(monthly.report_table()) == _rows(whole.report_table())
        for table in STAGES:
            assert _rows(monthly.staged(table)) == _rows(whole.staged(table))
        reopened.backfill(months)


def _landed(spark, service, days):
    """Made-up landed trips of one service: one for each day, an hour long."""
    kinds = {"string": "1", "int": 1, "bigint": 1, "double": 1.0}
    fields = [(f.name, f.dataType.simpleString()) for f in FILE_SCHEMAS[service].fields]
    rows = [[day + dt.timedelta(hours="dropoff" in n.lower()) if k == "timestamp_ntz" else kinds[k] for n, k in fields]
            + ["2024-06-01T00:00:00Z", "made_up.csv", service] for day in days]
    return spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in [*fields, *((n, "string") for n in ("extracted_at", "source_file", "taxi_type"))]))


def test_a_backfill_reads_the_raw_tables_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Two trips before the range, one of them just before it; February has none; one trip right after the range.
    days = [dt.datetime(*d) for d in ((2023, 5, 5), (2023, 12, 31, 23, 59, 59), (2024, 1, 1), (2024, 1, 31, 23), (2024, 3, 7), (2024, 3, 7, 1), (2024, 4, 1))]
    raw = {service: _landed(spark, service, days) for service in interval.PICKUP_TIMES}
    payments = spark.createDataFrame([(1, "Credit card")], "payment_type_id int, payment_type_name string")
    pipe = interval.IntervalPipeline(spark, {k: v.mapInArrow(counted, v.schema) for k, v in raw.items()}, payments, f"{scratch}/t")
    pipe.backfill(interval.month_intervals("2024-01", "2024-03"), passes=2)
    assert seen.value == 3 * len(days)
    whole = interval.IntervalPipeline(spark, raw, payments, f"{scratch}/whole")
    whole.run("2024-01-01 00:00:00", "2024-04-01 00:00:00")
    assert _rows(pipe.report_table()) == _rows(whole.report_table()) and pipe.report_table().count() == 9
    for table in STAGES:
        assert _rows(pipe.staged(table)) == _rows(whole.staged(table)) and pipe.staged(table).count() == 4


def test_replaced_partitions_hold_the_new_rows_alone(spark, scratch):
    def rows(*found):
        return spark.createDataFrame([(k, dt.date(2024, 3, d)) for k, d in found], "k int, day date")

    path = f"{scratch}/t"
    days = [f"2024-03-0{d}" for d in range(1, 5)]
    stored = writers.replace_partitions(rows(), path, "day", days, set())
    assert writers.read_table(spark, path).columns == ["k", "day"]
    stored = writers.replace_partitions(rows((1, 1), (2, 2), (3, 5)), path, "day", days, stored)
    stored = writers.replace_partitions(rows((4, 1), (5, 4)), path, "day", days, stored)
    assert {r.k: r.day.day for r in writers.read_table(spark, path).collect()} == {4: 1, 5: 4, 3: 5}
    assert stored == writers.stored_partitions(spark, path, "day") == {f"2024-03-0{d}" for d in (1, 2, 4, 5)}
    assert [r.k for r in writers.read_partitions(spark, path, "day", ["2024-03-04"]).collect()] == [5]


def test_a_merge_computes_its_batch_once(spark, scratch):
    path, seen = f"{scratch}/t", spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def rows(n):
        return spark.range(n).select("id", (F.col("id") % 3).alias("part")).coalesce(1).mapInArrow(counted, "id long, part long")

    writers.upsert(spark, rows(10), path, ["id"], "part")
    for merge in (writers.upsert, writers.delete_insert):
        before = seen.value
        merge(spark, rows(12), path, ["id"], "part")
        assert seen.value - before == 12 and writers.read_table(spark, path).count() == 12


def _green_file(spark, folder, month, days, late=()):
    """A headed CSV file of made-up green trips: one for each day, and late ones from other months."""
    schema = monthly_loader.loader_schema("green")
    at = [f"{month}-{d:02d} 08:00:00" for d in days] + list(late)
    rows = [[t if f.name in ("lpep_pickup_datetime", "lpep_dropoff_datetime") else "1" for f in schema.fields] for t in at]
    path = f"{folder}/green_tripdata_{month}.csv"
    spark.createDataFrame(rows, ", ".join(f"{n} string" for n in schema.fieldNames())).coalesce(1).write.option("header", True).csv(path)
    return path


def test_a_load_reads_the_keys_of_its_own_months(spark, scratch):
    loader = monthly_loader.MonthlyLoader(spark, "green", f"{scratch}/tables")
    files = [_green_file(spark, scratch, f"2024-0{m}", range(1, 11), late) for m, late in
             ((1, []), (2, ["2024-01-05 08:00:00", "2024-01-05 09:00:00"]), (3, ["2024-02-11 08:00:00"]), (4, []))]
    files.append(_green_file(spark, scratch, "2024-05", []))
    first = [loader.load(path, f"file-{k}") for k, path in enumerate(files)]
    # The second file repeats one trip of January and brings another one late.
    assert [(x.rows_inserted, x.rows_read) for x in first] == [(10, 0), (11, 10), (11, 10), (10, 0), (0, 0)]
    reopened = monthly_loader.MonthlyLoader(spark, "green", f"{scratch}/tables")
    again = [reopened.load(path, "again") for path in files]
    assert [(x.rows_inserted, x.rows_read) for x in again] == [(0, 11), (0, 22), (0, 21), (0, 10), (0, 0)]
    assert reopened.table().count() == 42 and reopened.table().columns == reopened.columns()


def test_keys_of_a_load_do_not_pass_through_the_driver(spark, scratch, monkeypatch):
    plans, stage = [], writers.stage
    monkeypatch.setattr(writers, "stage", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stage(df))
    loader = monthly_loader.MonthlyLoader(spark, "green", f"{scratch}/tables")
    path = _green_file(spark, scratch, "2024-01", range(1, 11))
    assert [loader.load(path, "a").rows_inserted, loader.load(path, "a").rows_inserted] == [10, 0]
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
