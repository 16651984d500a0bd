"""Rides land once, whatever is sent again and wherever the stream stops. Messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from taxilake.streaming import landing
from tests.oracle import assert_matches

AT = dt.datetime(2025, 1, 1)


def _messages(spark, *rows):
    """Messages of (partition, offset, produced second, zone, pickup day); without a zone there is no text."""
    def text(zone, day):
        return None if zone is None else json.dumps({"PULocationID": zone, "lpep_pickup_datetime": None if day is None else day * 86_400_000})
    return spark.createDataFrame([(p, o, AT + dt.timedelta(seconds=s), text(z, d)) for p, o, s, z, d in rows],
                                 "kafka_partition int, msg_offset bigint, produced_at timestamp_ntz, value string")


def _landed(table):
    return sorted((r.PULocationID, r.pickup_date and r.pickup_date.day, r.kafka_partition, r.msg_offset) for r in table.rides().collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topic_lands_once(request, spark, folder):
    base = request.getfixturevalue(folder)
    assert_matches(landing.land_ride_stream_job(spark, base), base, landing.LANDED_RIDES_SQL)


def test_messages_sent_again_change_nothing(spark, scratch):
    table = landing.RideLanding(spark, f"{scratch}/rides")
    first = _messages(spark, (0, 0, 5, 1, 0), (0, 1, 6, 1, 0), (1, 0, 7, 2, 1), (1, 1, 8, None, None), (0, 2, 9, 7, None))
    table.land(first, 0)
    expected = [(1, 1, 0, 0), (2, 2, 1, 0), (7, None, 0, 2)]
    assert _landed(table) == expected
    table.land(first, 0)
    table.land(first, 1)
    # The first message of ride 2 comes late, in another partition; ride 3 is new.
    table.land(_messages(spark, (2, 0, 1, 2, 1), (2, 1, 9, 3, 1), (2, 2, 10, 7, None)), 2)
    assert _landed(table) == [(1, 1, 0, 0), (2, 2, 2, 0), (3, 2, 2, 1), (7, None, 0, 2)]


def test_an_interrupted_batch_is_replaced(spark, scratch):
    table = landing.RideLanding(spark, f"{scratch}/rides")
    table.land(_messages(spark, (0, 0, 1, 1, 0)), 0)
    # Only a part of the batch was stored when it stopped.
    table.land(_messages(spark, (0, 1, 2, 2, 0)), 1)
    table.land(_messages(spark, (0, 1, 2, 2, 0), (0, 2, 3, 3, 0), (0, 3, 4, 4, 1)), 1)
    assert _landed(table) == [(1, 1, 0, 0), (2, 1, 0, 1), (3, 1, 0, 2), (4, 2, 0, 3)]
