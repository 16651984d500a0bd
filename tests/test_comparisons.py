"""Comparisons of the warehouse with its raw trips, against separate counts; and planted violations of each kind of check."""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from taxilake.operators import quality as Q
from taxilake.plans import comparisons as C
from taxilake.plans import interval, lake
from taxilake.plans.audits import duplicate_key_comparison
from tests.oracle import assert_matches, duck

BASES_SQL = """
with once as (
  select upper(trim(dispatching_base_num, ' ')) as base, pickup_datetime as pickup, dropoff_datetime, PULocationID as zone, DOLocationID,
         max(case when cast(SR_Flag as varchar) in ('1', '1.0') then 1 else 0 end) as shared
  from fhv_tripdata where dispatching_base_num is not null group by all)
select base as dispatching_base_num, cast(date_trunc('month', pickup) as date) as dispatch_month, count(*) as dispatches,
       cast(sum(shared) as bigint) as shared_dispatches, count(distinct cast(pickup as date)) as active_days, count(distinct zone) as pickup_zones
from once group by 1, 2
"""


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_monthly_base_dispatches(spark, base):
    assert_matches(C.monthly_base_dispatches_job(spark, base), base, BASES_SQL)


def test_revenue_drift_adds_up(spark, base):
    rows = C.revenue_drift_job(spark, base).collect()
    raw = duck(base, "select (select count(*) from yellow_tripdata) + (select count(*) from green_tripdata)")[1][0][0]
    fact = C.warehouse.build_fact(C.warehouse.load_inputs(spark, base)).count()
    assert sum(r.raw_trips for r in rows) == raw and sum(r.fact_trips for r in rows) == fact
    assert all(r.dedup_trips == r.raw_trips - r.no_vendor_trips - r.fact_trips >= 0 for r in rows)
    assert all(r.dedup_revenue == r.raw_revenue - r.no_vendor_revenue - r.fact_revenue for r in rows)


def test_keys_disagree_only_where_they_read_different_fields(spark):
    """Made-up trips: two differ in their dropoff, two more in their fare, one is an exact copy."""
    at = dt.datetime(2024, 3, 1, 12)
    rows = [(1, at, at + dt.timedelta(minutes=m), 7, 8, fare, 1.0) for m, fare in ((5, 1.0), (6, 1.0), (6, 2.0), (6, 3.0), (6, 3.0))]
    trips = spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                                        "PULocationID int, DOLocationID int, fare_amount double, trip_distance double")
    got = {(r.kept_by, r.merged_by): r.trips for r in C.key_disagreement({"yellow": trips}).collect()}
    assert got == {("trip_hash", "surrogate_key"): 1, ("row_hash", "surrogate_key"): 3, ("row_hash", "trip_hash"): 2,
                   ("surrogate_key", "trip_hash"): 0, ("surrogate_key", "row_hash"): 0, ("trip_hash", "row_hash"): 0}


def test_zone_travel_matrix(spark, odd):
    fact = C.warehouse.build_fact(C.warehouse.load_inputs(spark, odd))
    trips = defaultdict(list)
    for r in fact.collect():
        trips[r.pickup_location_id, r.dropoff_location_id].append(r)
    starts = Counter()
    for (a, _), rs in trips.items():
        starts[a] += len(rs)
    got = C.zone_travel_matrix(fact).collect()
    assert len(got) == len(trips)
    for r in got:
        rs = trips[r.pickup_location_id, r.dropoff_location_id]
        amounts = sorted(float(x.total_amount) for x in rs if x.total_amount is not None)
        middle = (amounts[(len(amounts) - 1) // 2] + amounts[len(amounts) // 2]) / 2 if amounts else None
        assert (r.trips, r.pickup_share) == (len(rs), pytest.approx(len(rs) / starts[r.pickup_location_id]))
        assert r.median_total_amount == (None if middle is None else pytest.approx(middle))


def test_checks_find_planted_violations(spark, caplog):
    """Made-up rows that break every check once."""
    at = dt.datetime(2024, 3, 1, 12)
    rows = spark.createDataFrame([(1, 5, at, at), (1, -5, at, at - dt.timedelta(minutes=1)), (None, 9, at, at)],
                                 "k int, v int, pickup timestamp_ntz, dropoff timestamp_ntz")
    checks = Q.run_row_checks(rows, [Q.not_null("k"), Q.accepted_values("v", [5, 9]), Q.non_negative("v"), Q.positive("v"),
                                     Q.dropoff_before_pickup("pickup", "dropoff")])
    for more in (Q.unique(rows, "k"), Q.unique_combination(rows, ["k", "pickup"]), Q.duplicate_rows_by_key(rows.where("k = 1"), "k"),
                 Q.relationships(rows, "v", rows.where("v > 0"), "v")):
        checks = checks.unionByName(more)
    with caplog.at_level(logging.WARNING):
        assert [r.violations for r in interval.violated("t", checks)] == [1] * 9
    assert len(caplog.records) == 9


def test_publication_keeps_all_rows(spark, odd):
    assert all(r.source_rows == r.published_rows > 0 for r in lake.publish_to_lake_job(spark, odd).collect())


TRIP = "VendorID int, {0}pickup_datetime timestamp_ntz, {0}dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, fare_amount double, trip_distance double"


def test_disagreements_are_counted_without_copies_of_each_row(spark):
    trips = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), None, 7, 8, 1.0, 1.0)], TRIP.format("tpep_"))
    assert "Expand" not in C.key_disagreement({"yellow": trips})._jdf.queryExecution().executedPlan().toString()


def test_each_key_is_counted_by_itself(spark):
    """Made-up trips: one of them twice, and one with another fare."""
    at = dt.datetime(2024, 3, 1)
    rows = [(1, at, at, 7, 8, fare, 1.0) for fare in (1.0, 1.0, 2.0)]
    yellow, green = (spark.createDataFrame(rows, TRIP.format(p)) for p in ("tpep_", "lpep_"))
    fhv = spark.createDataFrame(rows, TRIP.format("")).withColumn("dispatching_base_num", F.lit("B1"))
    found = duplicate_key_comparison(yellow, green, fhv)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("fhv", 3, None, 1, None), ("green", 3, 1, 1, 2), ("yellow", 3, 1, 1, 2)]
