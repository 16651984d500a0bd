"""The demand forecast on held-out trips: better than repeating an earlier month, and blind to what comes later."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from taxilake.plans import demand
from taxilake.plans import warehouse as W

START = dt.datetime(2024, 12, 1)


def _expected(df):
    return {(r.location_id, r.hour_start): round(r.expected_trips, 9) for r in df.collect()}


def test_forecast_beats_an_earlier_month(spark, sf001):
    rows = demand.forecast_zone_demand_job(spark, sf001).collect()
    fact = W.build_fact(W.load_inputs(spark, sf001)).select("pickup_location_id", "pickup_datetime").collect()
    trips = Counter((r.pickup_location_id, r.pickup_datetime.replace(minute=0, second=0, microsecond=0)) for r in fact)
    zones = {r.locationid for r in W.load_inputs(spark, sf001)["zones"].collect()}
    assert len(rows) == len({(r.location_id, r.hour_start) for r in rows}) == len(zones) * 744
    assert all(r.actual_trips == trips[r.location_id, r.hour_start] and r.expected_trips >= 0 for r in rows)
    error = sum((r.expected_trips - r.actual_trips) ** 2 for r in rows)
    repeated = sum((trips[r.location_id, r.hour_start - dt.timedelta(days=35)] - r.actual_trips) ** 2 for r in rows)
    assert error < repeated
    expected, actual = sum(r.expected_trips for r in rows), sum(r.actual_trips for r in rows)
    assert abs(expected - actual) < actual / 3
    by_zone, seen = Counter(), Counter()
    for r in rows:
        by_zone[r.location_id] += r.expected_trips
        seen[r.location_id] += r.actual_trips
    assert sum((by_zone[z] - seen[z]) ** 2 for z in zones) < sum((expected / len(zones) - seen[z]) ** 2 for z in zones)


def test_later_trips_leave_the_forecast_alone(spark, odd):
    inputs = W.load_inputs(spark, odd)
    fact = W.build_fact(inputs).select("pickup_location_id", "pickup_datetime")
    whole = _expected(demand.forecast_zone_demand(fact, inputs["zones"], "2024-12"))
    assert whole == _expected(demand.forecast_zone_demand(fact.where(fact.pickup_datetime < START), inputs["zones"], "2024-12"))
    assert set(_expected(demand.forecast_zone_demand(fact.limit(0), inputs["zones"], "2024-12")).values()) == {0.0}
