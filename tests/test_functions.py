"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from taxilake.functions.casts import lenient_code, null_if_negative, to_money
from taxilake.functions.keys import SURROGATE_NULL, row_hash, surrogate_key, trip_hash
from taxilake.functions.text import plain_number, shortest_decimal, two_decimals
from taxilake.functions.time import duration_minutes, epoch_millis
from taxilake.sources.files import month_sequence, snake_case


def test_plain_number_text(spark):
    df = spark.createDataFrame([(12.0,), (1.5,), (1.0e7,), (0.0001,), (-3.25,), (None,)], "x double")
    got = [r[0] for r in df.select(plain_number("x")).collect()]
    assert got == ["12", "1.5", "10000000", "0.0001", "-3.25", None]


def test_shortest_decimal_and_two_decimals(spark):
    df = spark.createDataFrame([(3.0, -12.5), (1.25, 19.0), (1.0e7, 0.005)], "d double, a double")
    got = [tuple(r) for r in df.select(shortest_decimal("d"), two_decimals("a")).collect()]
    assert got == [("3.0", "-12.50"), ("1.25", "19.00"), ("10000000.0", "0.01")]


def test_duration_counts_minute_boundaries(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 59), dt.datetime(2024, 1, 1, 0, 1, 0)),
            (dt.datetime(2024, 1, 1, 0, 5, 0), dt.datetime(2024, 1, 1, 0, 3, 30)),
            (dt.datetime(2024, 1, 1, 0, 0, 0), None)]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz")
    assert [r[0] for r in df.select(duration_minutes("p", "d")).collect()] == [1, -2, None]


def test_lenient_codes_and_money(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("2.5",), ("x",), (None,), (" 3 ",)], "c string")
    assert [r[0] for r in df.select(lenient_code("c")).collect()] == [1, 1, 3, None, None, 3]
    m = spark.createDataFrame([(1.0005,), (-2.0,), (None,)], "v double")
    got = [tuple(r) for r in m.select(to_money("v").cast("string"), null_if_negative("v")).collect()]
    assert got == [("1.001", 1.0005), ("-2.000", None), (None, None)]


def test_keys_follow_their_conventions(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 1, 8, 0, 0), None, 12.0, "Yellow")],
                               "v int, p timestamp_ntz, z int, f double, s string")
    sk, th, rh = df.select(surrogate_key(df, ["v", "p", "z", "s"]), trip_hash(df, ["v", "p", "z"]),
                           row_hash(df, ["v", "p", "z", "f"])).first()
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()
    assert sk == md5(f"1-2024-03-01 08:00:00-{SURROGATE_NULL}-Yellow")
    assert th == md5("1||2024-03-01 08:00:00||")
    assert rh == md5("12024-03-01 08:00:0012")


def test_surrogate_key_keeps_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 8, 0, 0, 500000),)], "p timestamp_ntz")
    got = df.select(surrogate_key(df, ["p"])).first()[0]
    assert got == hashlib.md5(b"2024-03-01 08:00:00.500000").hexdigest()


def test_epoch_millis_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 10, 1, 0, 0, 0),)], "t timestamp_ntz")
        assert df.select(epoch_millis("t")).first()[0] == 1727740800000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_sequence_and_names():
    assert month_sequence("2024-01-15", "2024-03-02") == ["2024-01", "2024-02", "2024-03"]
    assert month_sequence("2023-12", "2024-01") == ["2023-12", "2024-01"]
    for bad in [(None, "2024-01"), ("2024-03", "2024-01")]:
        with pytest.raises(ValueError):
            month_sequence(*bad)
    assert [snake_case(n) for n in ["VendorID", "PULocationID", "DOLocationID", "RatecodeID", "fare_amount"]] == [
        "vendor_id", "pu_location_id", "do_location_id", "ratecode_id", "fare_amount"]


def test_shortest_text_is_not_truncated(spark):
    df = spark.createDataFrame([(0.1 + 0.2,)], "x double")
    assert df.select(plain_number("x")).first()[0] == "0.30000000000000004"
