"""The warehouse kept month by month equals a full build over the files so far."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from taxilake.plans import warehouse as W
from taxilake.plans.warehouse_months import MonthlyWarehouse, file_rows


def _rows(df):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.select(sorted(df.columns)).collect()), key=repr)


def _rebuilt(inputs, months):
    names = "|".join(months)
    return W.build_fact({**inputs, **{s: inputs[s].where(F.col("source_file").rlike(names)) for s in ("green", "yellow")}})


def test_each_month_equals_a_full_build(spark, data_root, scratch):
    inputs = W.load_inputs(spark, os.path.join(data_root, "sf0.01"))
    tables = MonthlyWarehouse(spark, scratch, inputs["zones"], inputs["payments"])
    months, trips, revenue, late = ["2024-02", "2024-01", "2024-03"], 0, 0, 0
    for k, month in enumerate(months):
        report = tables.load(file_rows(inputs["green"], month), file_rows(inputs["yellow"], month)).collect()
        trips += sum(r.added_trips for r in report)
        revenue += sum(r.revenue_change for r in report)
        late += sum(str(r.revenue_month)[:7] != month for r in report)
        fact = _rebuilt(inputs, months[:k + 1])
        assert _rows(tables.fact_table()) == _rows(fact)
        assert _rows(tables.mart_table()) == _rows(W.monthly_zone_revenue(fact))
        assert (trips, revenue) == tuple(fact.agg(F.count("*"), F.sum("total_amount")).first())
    assert late
    reopened = MonthlyWarehouse(spark, scratch, inputs["zones"], inputs["payments"])
    assert reopened.load(file_rows(inputs["green"], "2024-02"), file_rows(inputs["yellow"], "2024-02")).count() == 0
    assert _rows(reopened.mart_table()) == _rows(W.monthly_zone_revenue(fact))


def test_a_better_copy_revises_a_stored_trip(spark, data_root, scratch):
    inputs = W.load_inputs(spark, os.path.join(data_root, "sf0.001"))
    tables = MonthlyWarehouse(spark, scratch, inputs["zones"], inputs["payments"])
    none = inputs["yellow"].limit(0)
    trip = inputs["green"].where("VendorID is not null and total_amount > 0 and lpep_dropoff_datetime > lpep_pickup_datetime").limit(1).persist()
    earlier = trip.withColumn("lpep_dropoff_datetime", F.col("lpep_pickup_datetime")).withColumn("total_amount", F.lit(None).cast("double"))
    amount = W.stage_green(trip).first().total_amount
    steps = [(trip, [(1, 0, amount)]), (earlier, [(0, 1, -amount)]), (trip, []), (trip.limit(0), [])]
    for rows, expected in steps:
        assert [(r.added_trips, r.revised_trips, r.revenue_change) for r in tables.load(rows, none).collect()] == expected
    stored = tables.fact_table().collect()
    assert len(stored) == 1 and stored[0].total_amount is None


def test_copies_are_compared_by_their_own_payment(spark, data_root, scratch):
    inputs = W.load_inputs(spark, os.path.join(data_root, "sf0.001"))
    tables = MonthlyWarehouse(spark, scratch, inputs["zones"], inputs["payments"])
    trip = inputs["green"].where("VendorID is not null").limit(1).persist()
    unknown, paid = (trip.withColumn("payment_type", F.lit(p).cast("string")) for p in (None, "2"))
    for rows, payment in ((unknown, 0), (paid, 2), (unknown, 2)):
        assert tables.load(rows, inputs["yellow"].limit(0)).where("revised_trips > 0").count() == 0
        assert [r.payment_type for r in tables.fact_table().collect()] == [payment]


def test_trips_of_a_month_do_not_pass_through_the_driver(spark, data_root, scratch):
    inputs = W.load_inputs(spark, os.path.join(data_root, "sf0.001"))
    tables = MonthlyWarehouse(spark, scratch, inputs["zones"], inputs["payments"])
    tables.load(file_rows(inputs["green"], "2024-02"), file_rows(inputs["yellow"], "2024-02"))
    stored = tables._stored(tables.months)
    plan = tables._changes(stored, tables.months)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
