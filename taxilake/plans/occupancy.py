"""Taxis under way: how many trips run at once, and for how long, in every hour.

Each trip adds one at its pickup and takes one away at its dropoff. Changes at
the same instant are summed before any order is needed, so a task orders the
distinct instants of one hour, however many trips it has. What an hour starts
with comes from the net changes of the hours before: one row per hour and service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions.time import EPOCH_NTZ
from taxilake.plans import warehouse

HOUR = 3_600_000_000  # microseconds


def trips_under_way(fact: DataFrame) -> DataFrame:
    """Peak number of trips under way, its first instant and the trips' total minutes, per service and hour.

    A trip is under way from its pickup up to, but not including, its dropoff;
    without a later dropoff it never is. Hours without a trip under way have no row.
    """
    def micros(column: str) -> str:
        return f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, {column})"

    ends = fact.where("dropoff_datetime > pickup_datetime").select("service_type", F.expr(
        f"inline(array(struct({micros('pickup_datetime')} as at, 1L as change), struct({micros('dropoff_datetime')} as at, -1L as change)))"))
    instants = ends.groupBy("service_type", F.expr(f"at - pmod(at, {HOUR})").alias("hour"), "at").agg(F.sum("change").alias("change"))

    # Within an hour, counts are relative to what the hour starts with.
    so_far = F.sum("change").over(Window.partitionBy("service_type", "hour").orderBy("at"))
    hours = instants.withColumn("count", so_far).groupBy("service_type", "hour").agg(
        F.sum("change").alias("net"), F.min("at").alias("first_at"),
        F.max(F.struct("count", (-F.col("at")).alias("earliest"))).alias("top"),
        F.sum(F.expr(f"change * (hour + {HOUR} - at)")).alias("micros"))
    top = F.expr("case when first_at > hour then greatest(top, named_struct('count', 0L, 'earliest', -hour)) else top end")

    by_hour = Window.partitionBy("service_type").orderBy("hour")
    hours = hours.select("service_type", "hour", "net", "micros", top.alias("top"), F.sum("net").over(by_hour).alias("left_over"),
                         F.lead("hour").over(by_hour).alias("next_hour"))
    # Hours in which no trip starts or ends keep the trips left over from the hour before.
    rows = hours.select("service_type", F.expr(f"""inline(concat(
        array(struct(hour, left_over - net + top.count as peak_trips, -top.earliest as peak_at, (left_over - net) * {HOUR} + micros as micros)),
        case when left_over > 0 and next_hour > hour + {HOUR}
             then transform(sequence(hour + {HOUR}, next_hour - {HOUR}, {HOUR}L),
                            h -> struct(h as hour, left_over as peak_trips, h as peak_at, left_over * {HOUR} as micros))
             else array() end))"""))
    return rows.where("peak_trips > 0").select(
        "service_type", F.expr(f"timestampadd(MICROSECOND, hour, {EPOCH_NTZ})").alias("hour_start"), "peak_trips",
        F.expr(f"timestampadd(MICROSECOND, peak_at, {EPOCH_NTZ})").alias("peak_at"), (F.col("micros") / F.lit(6e7)).alias("trip_minutes"))


def trips_under_way_job(spark: SparkSession, base: str) -> DataFrame:
    """Occupied taxis of each service in every hour, from the whole trip fact."""
    return trips_under_way(warehouse.build_fact(warehouse.load_inputs(spark, base)))
