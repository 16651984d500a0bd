"""Ad-hoc questions over the raw trip tables: counts, top-1 and ratios.

Literals are parameters. Date filters are half-open ranges on the raw
timestamp so they reach the Parquet scan as pushed filters; top-1 answers use
``orderBy(...).limit(1)``, which Spark runs as a per-partition top-k without a
full sort. Ordered answers carry explicit tie-breaks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.time import duration_hours
from taxilake.operators.lookups import lookup
from taxilake.sources.seeds import ZONE_SCHEMA, read_seed
from taxilake.sources.tables import external_table, read_table, table_path


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def _day_range(column: str, day: str):
    start = dt.date.fromisoformat(day)
    end = start + dt.timedelta(days=1)
    return (F.col(column) >= _ts(f"{start} 00:00:00")) & (F.col(column) < _ts(f"{end} 00:00:00"))


def _month_range(column: str, month: str):
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return (F.col(column) >= _ts(f"{start} 00:00:00")) & (F.col(column) < _ts(f"{end} 00:00:00"))


def short_trip_count(green: DataFrame, start: str, end: str, max_miles: float = 1.0) -> DataFrame:
    """Trips of at most ``max_miles`` picked up between two instants, both included."""
    return (green.filter(F.col("lpep_pickup_datetime").between(_ts(start), _ts(end))
                         & (F.col("trip_distance") <= max_miles))
            .agg(F.count("*").cast("bigint").alias("cnt")))


def longest_trip_distance(green: DataFrame, below_miles: float = 100.0) -> DataFrame:
    """Pickup time and distance of the longest trip under ``below_miles``; earliest pickup wins ties."""
    return (green.filter(F.col("trip_distance") < below_miles)
            .select("lpep_pickup_datetime", "trip_distance")
            .orderBy(F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc_nulls_last())
            .limit(1))


def top_pickup_zone_on_day(green: DataFrame, zones: DataFrame, day: str, measure: str = "trip_distance") -> DataFrame:
    """Pickup zone name with the largest sum of ``measure`` on one day.

    Ids sharing a name pool; an unmatched id counts under a null name.
    """
    names = zones.select(F.col("locationid").alias("PULocationID"), F.col("zone").alias("pickup_zone"))
    day_rows = green.filter(_day_range("lpep_pickup_datetime", day)).select("PULocationID", measure)
    top = (lookup(day_rows, names, "PULocationID", "left")
           .groupBy("pickup_zone").agg(F.sum(measure).cast("double").alias("total_amount"))
           .orderBy(F.col("total_amount").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last())
           .limit(1))
    return top.select(F.to_date(F.lit(day)).alias("date"), "pickup_zone", "total_amount")


def largest_tip_dropoff_zone(green: DataFrame, zones: DataFrame, month: str, pickup_zone_id: int) -> DataFrame:
    """For pickups in the zone named like ``pickup_zone_id`` in ``month``, the largest tip.

    Groups are (pickup time, dropoff zone name); ties go to the earliest pickup,
    then the smallest zone name (null last).
    """
    target = zones.filter(F.col("locationid") == pickup_zone_id).select("zone")
    pickup_ids = zones.join(target, "zone", "left_semi").select(F.col("locationid").alias("PULocationID"))
    dropoff_names = zones.select(F.col("locationid").alias("DOLocationID"), F.col("zone").alias("do_zone_name"))
    rows = (green.filter(_month_range("lpep_pickup_datetime", month))
            .select("lpep_pickup_datetime", "PULocationID", "DOLocationID", "tip_amount"))
    rows = lookup(rows, pickup_ids, "PULocationID", "left_semi")
    rows = lookup(rows, dropoff_names, "DOLocationID", "left")
    return (rows.groupBy(F.col("lpep_pickup_datetime").alias("pickup_dt"), "do_zone_name")
            .agg(F.max("tip_amount").alias("tip_amount"))
            .orderBy(F.col("tip_amount").desc_nulls_last(), F.col("pickup_dt").asc(),
                     F.col("do_zone_name").asc_nulls_last())
            .limit(1))


def zero_fare_count(yellow: DataFrame) -> DataFrame:
    """Trips whose fare is exactly zero (negative zero included, null excluded)."""
    return yellow.filter(F.abs(F.col("fare_amount")) == 0).agg(F.count("*").cast("bigint").alias("cnt"))


def trips_on_day(yellow: DataFrame, day: str) -> DataFrame:
    """Trips that started on one calendar day."""
    return yellow.filter(_day_range("tpep_pickup_datetime", day)).agg(F.count("*").cast("bigint").alias("cnt"))


def longest_trip_hours(yellow: DataFrame) -> DataFrame:
    """Largest dropoff-minus-pickup, in fractional hours of whole seconds."""
    return yellow.agg(F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime"))
                      .cast("double").alias("trip_hours_max"))


def least_frequent_zones(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone name, least frequent first; unmatched ids drop out (inner join)."""
    names = zones.select(F.col("locationid").alias("PULocationID"), "zone")
    return (lookup(yellow.select("PULocationID"), names, "PULocationID", "inner")
            .groupBy("zone").agg(F.count("*").cast("bigint").alias("trip_count"))
            .orderBy(F.col("trip_count").asc(), F.col("zone").asc_nulls_last()))


def file_period(source_file: str = "source_file"):
    """'yellow_tripdata_2024-03.csv.gz' -> '2024-03': after the second '_', up to the first '.'."""
    return F.split_part(F.split_part(F.col(source_file), F.lit("_"), F.lit(3)), F.lit("."), F.lit(1))


def file_year(source_file: str = "source_file"):
    """'yellow_tripdata_2024-03.csv.gz' -> '2024': after the second '_', up to the first '-'."""
    return F.split_part(F.split_part(F.col(source_file), F.lit("_"), F.lit(3)), F.lit("-"), F.lit(1))


def rows_by_file_year(tables: dict[str, DataFrame], year: str) -> DataFrame:
    """Rows per service whose file name carries ``year``; pickup time plays no part."""
    parts = [df.filter(file_year() == year).agg(F.count("*").cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("taxi_type"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_by_file_month(yellow: DataFrame, period: str) -> DataFrame:
    """Rows that came from one month's file (late rows count with their file)."""
    return yellow.filter(file_period() == period).agg(F.count("*").cast("bigint").alias("row_count"))


# ---------------------------------------------------------------- jobs (spark, base folder)

def _zones(spark: SparkSession, base: str) -> DataFrame:
    return read_seed(spark, table_path(base, "taxi_zones"), ZONE_SCHEMA)


def short_trip_count_job(spark: SparkSession, base: str, start: str = "2024-11-01 00:00:00",
                         end: str = "2024-12-01 00:00:00") -> DataFrame:
    """Green trips of at most one mile picked up in [start, end]."""
    return short_trip_count(read_table(spark, base, "green_tripdata"), start, end)


def longest_trip_distance_job(spark: SparkSession, base: str) -> DataFrame:
    """Longest green trip under 100 miles."""
    return longest_trip_distance(read_table(spark, base, "green_tripdata"))


def top_pickup_zone_on_day_job(spark: SparkSession, base: str, day: str = "2024-11-18",
                               measure: str = "trip_distance") -> DataFrame:
    """Top green pickup zone on a day by a summed measure."""
    return top_pickup_zone_on_day(read_table(spark, base, "green_tripdata"), _zones(spark, base), day, measure)


def largest_tip_dropoff_zone_job(spark: SparkSession, base: str, month: str = "2024-11",
                                 pickup_zone_id: int = 75) -> DataFrame:
    """Largest green tip by (pickup time, dropoff zone) for one pickup zone and month."""
    return largest_tip_dropoff_zone(read_table(spark, base, "green_tripdata"), _zones(spark, base), month,
                                    pickup_zone_id)


def table_row_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the yellow files, registered and queried in place as a named table."""
    table = external_table(spark, table_path(base, "yellow_tripdata"), "yellow_tripdata_external")
    return spark.sql(f"SELECT CAST(count(*) AS BIGINT) AS row_count FROM {table}")


def zero_fare_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Yellow trips with a zero fare."""
    return zero_fare_count(read_table(spark, base, "yellow_tripdata"))


def trips_on_day_job(spark: SparkSession, base: str, day: str = "2024-11-15") -> DataFrame:
    """Yellow trips started on one day."""
    return trips_on_day(read_table(spark, base, "yellow_tripdata"), day)


def longest_trip_hours_job(spark: SparkSession, base: str) -> DataFrame:
    """Longest yellow trip in hours."""
    return longest_trip_hours(read_table(spark, base, "yellow_tripdata"))


def least_frequent_zones_job(spark: SparkSession, base: str) -> DataFrame:
    """Yellow pickups per zone name, least frequent first."""
    return least_frequent_zones(read_table(spark, base, "yellow_tripdata"), _zones(spark, base))


def rows_by_file_year_job(spark: SparkSession, base: str, year: str = "2024") -> DataFrame:
    """Yellow and green rows whose file name carries a year."""
    return rows_by_file_year({"yellow": read_table(spark, base, "yellow_tripdata"),
                              "green": read_table(spark, base, "green_tripdata")}, year)


def rows_by_file_month_job(spark: SparkSession, base: str, period: str = "2024-03") -> DataFrame:
    """Yellow rows from one month's file."""
    return rows_by_file_month(read_table(spark, base, "yellow_tripdata"), period)
