"""Hourly demand of each taxi zone in a coming month, learned from the trips before it.

One zone and hour has few trips, so its own past says little. The forecast
takes two things that many trips agree on: how busy a zone is, and how the
city's trips spread over the 168 hours of a week. Recent weeks count more than
old ones. The trips are read once, into counts by zone, week and hour of week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.time import epoch_seconds
from taxilake.operators import writers
from taxilake.operators.lookups import lookup
from taxilake.plans import warehouse
from taxilake.session import work_path

# What a week counts for, compared with the week after it.
FADING = 0.9


def _hour_of_week(column: str) -> Column:
    return (F.dayofweek(column) * 24 + F.hour(column)).cast("int")


def zone_rates(history: DataFrame, month: str) -> DataFrame:
    """Expected trips per zone and hour of week after ``history``, which ends where ``month`` (``yyyy-MM``) begins."""
    start = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
    past = history.withColumn("_start", start)
    age = F.floor((epoch_seconds("_start") - epoch_seconds("pickup_datetime") - 1) / (7 * 86_400))
    counts = writers.stage(past.groupBy(F.col("pickup_location_id").alias("location_id"), age.alias("weeks_ago"),
                                        _hour_of_week("pickup_datetime").alias("hour_of_week")).agg(F.count("*").alias("trips")))
    weight = F.pow(F.lit(FADING), "weeks_ago")
    weighted = F.sum(F.col("trips") * weight)
    weeks = counts.select("weeks_ago").distinct().agg(F.sum(weight)).first()[0] or 1.0
    trips = counts.agg(weighted).first()[0] or 1.0
    zones = counts.where("location_id is not null").groupBy("location_id").agg((weighted / F.lit(weeks)).alias("weekly_trips"))
    # At most 168 rows: the week's hours with their share of all trips.
    hours = counts.groupBy("hour_of_week").agg((weighted / F.lit(trips)).alias("share")).collect()
    week = F.array(*[F.struct(F.lit(h.hour_of_week).alias("hour_of_week"), F.lit(h.share).alias("share")) for h in hours])
    week = week.cast("array<struct<hour_of_week:int,share:double>>") if hours else F.expr("cast(array() as array<struct<hour_of_week:int,share:double>>)")
    return zones.select("location_id", "weekly_trips", F.inline(week)).select(
        "location_id", "hour_of_week", (F.col("weekly_trips") * F.col("share")).alias("expected_trips"))


def forecast_zone_demand(fact: DataFrame, zones: DataFrame, month: str) -> DataFrame:
    """Expected and actual trips of every zone in every hour of ``month``; only trips before it shape what is expected."""
    start = F.lit(f"{month}-01 00:00:00").cast("timestamp_ntz")
    end = F.add_months(F.lit(f"{month}-01").cast("date"), 1).cast("timestamp_ntz")
    rates = zone_rates(fact.where(F.col("pickup_datetime") < start), month)
    actual = fact.where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)).groupBy(
        F.col("pickup_location_id").alias("location_id"), F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count("*").alias("actual_trips"))
    hours = F.sequence(start, end - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    grid = zones.select(F.col("locationid").cast("int").alias("location_id"), F.explode(hours).alias("hour_start"))
    grid = lookup(grid.withColumn("hour_of_week", _hour_of_week("hour_start")), rates, ["location_id", "hour_of_week"])
    return lookup(grid, actual, ["location_id", "hour_start"]).select(
        "location_id", "hour_start", F.coalesce("expected_trips", F.lit(0.0)).alias("expected_trips"),
        F.coalesce("actual_trips", F.lit(0)).cast("bigint").alias("actual_trips"))


def forecast_zone_demand_job(spark: SparkSession, base: str, month: str = "2024-12") -> DataFrame:
    """Write the forecast of one month from the whole trip fact; return the table."""
    inputs, path = warehouse.load_inputs(spark, base), work_path(spark, "zone_demand")
    writers.overwrite(forecast_zone_demand(warehouse.build_fact(inputs), inputs["zones"], month), path)
    return writers.read_table(spark, path)
