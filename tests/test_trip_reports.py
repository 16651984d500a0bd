"""Taxis under way, checked trips and warehouse targets, on made-up rows and against their tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from taxilake.operators import writers
from taxilake.plans import occupancy, quarantine, targets
from taxilake.plans import warehouse as W
from taxilake.sources.tables import TRIP_TABLES, read_table

DAY = dt.datetime(2024, 3, 1)


def _at(hours, minutes=0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes)


def _under_way(spark, trips):
    fact = spark.createDataFrame(trips, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    return {(r.service_type, r.hour_start): (r.peak_trips, r.peak_at, r.trip_minutes) for r in occupancy.trips_under_way(fact).collect()}


def test_a_taxi_that_takes_the_next_ride_is_one_taxi(spark):
    trips = [("Green", _at(10), _at(10, 30)), ("Green", _at(10, 30), _at(11)), ("Green", _at(12), _at(12)), ("Green", _at(13), _at(12)),
             ("Green", _at(13), None)]
    assert _under_way(spark, trips) == {("Green", _at(10)): (1, _at(10), 60.0)}
    assert _under_way(spark, []) == {}


def test_long_trips_fill_the_hours_between(spark):
    trips = [("Green", _at(1, 50), _at(5, 10)), ("Green", _at(2), _at(5)), ("Yellow", _at(5), _at(5, 1)), ("Green", _at(5), _at(5, 20))]
    assert _under_way(spark, trips) == {
        ("Green", _at(1)): (1, _at(1, 50), 10.0), ("Green", _at(2)): (2, _at(2), 120.0), ("Green", _at(3)): (2, _at(3), 120.0),
        ("Green", _at(4)): (2, _at(4), 120.0), ("Green", _at(5)): (2, _at(5), 30.0), ("Yellow", _at(5)): (1, _at(5), 1.0)}


def test_every_trip_is_clean_or_held_back(spark, odd, scratch):
    raw = {s: read_table(spark, odd, t) for s, (t, _, _) in TRIP_TABLES.items()}
    quarantine.quarantine_trips(spark, raw, read_table(spark, odd, "taxi_zones"), scratch)
    held = Counter(r.taxi_type for r in writers.read_table(spark, f"{scratch}/quarantine").collect())
    for service, df in raw.items():
        clean = writers.read_table(spark, f"{scratch}/clean_{service}")
        rows, kept = Counter(map(tuple, df.collect())), Counter(map(tuple, clean.collect()))
        assert clean.schema == df.schema and kept <= rows
        assert held[service] == (rows - kept).total() > 0


def test_a_development_build_leaves_production_alone(spark, odd, scratch):
    inputs = W.load_inputs(spark, odd)
    prod = targets.build_target(spark, inputs, scratch, targets.PROD)
    before = sorted(map(repr, prod["build_trip_fact"].collect()))
    dev = targets.build_target(spark, inputs, scratch, targets.DEV)
    start, end = targets.DEV.staging
    month = prod["build_trip_fact"].where(writers.interval_predicate("pickup_datetime", start, end))
    assert sorted(map(repr, dev["build_trip_fact"].collect())) == sorted(map(repr, month.collect()))
    assert sorted(map(repr, W.read_fact(spark, f"{scratch}/prod/build_trip_fact").collect())) == before
