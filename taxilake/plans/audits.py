"""Load audits over the raw trip tables: per-file counts, late arrivals,
freshness and a comparison of the three trip-key conventions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.keys import row_hash, surrogate_key, trip_hash
from taxilake.functions.time import hours_since
from taxilake.sources.tables import TRIP_TABLES, read_table


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (service, source file), repeats included."""
    return _stack([df.groupBy("source_file").agg(F.count("*").cast("bigint").alias("row_count"))
                   .select(F.lit(name).alias("taxi_type"), "source_file", "row_count")
                   for name, df in tables.items()])


def late_arrivals_by_file(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per file: rows, rows picked up before the file's month and rows after it."""
    parts = []
    for name, (df, pickup) in tables.items():
        file_month = F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2})", 1)
        pickup_month = F.date_format(F.col(pickup), "yyyy-MM")
        parts.append(df.groupBy("source_file").agg(
            F.count("*").cast("bigint").alias("rows"),
            F.count_if(pickup_month < file_month).cast("bigint").alias("earlier_rows"),
            F.count_if(pickup_month > file_month).cast("bigint").alias("later_rows"),
        ).select(F.lit(name).alias("taxi_type"), "source_file", "rows", "earlier_rows", "later_rows"))
    return _stack(parts)


def source_freshness(tables: dict[str, tuple[DataFrame, str]], as_of: str,
                     warn_hours: float = 24.0, error_hours: float = 48.0) -> DataFrame:
    """Newest pickup per source and its age at ``as_of``: pass, warn or error."""
    parts = []
    for name, (df, pickup) in tables.items():
        parts.append(df.agg(F.max(pickup).alias("max_loaded_at"))
                     .select(F.lit(name).alias("source"), "max_loaded_at"))
    out = _stack(parts).withColumn(
        "age_hours", hours_since(F.lit(as_of).cast("timestamp_ntz"), "max_loaded_at"))
    status = (F.when(F.col("age_hours") <= warn_hours, "pass")
              .when(F.col("age_hours") <= error_hours, "warn").otherwise("error"))
    return out.withColumn("status", status).select("source", "max_loaded_at", "age_hours", "status")


def _typed_keys(df: DataFrame, service: str, pickup: str, dropoff: str) -> DataFrame:
    """The raw fields each key convention reads, typed as the keying job types them."""
    return df.select(
        F.col("VendorID").cast("int").alias("vendor_id"), F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"), F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.lit(service).alias("service_type"), "fare_amount", "trip_distance")


def _distinct_keys(name: str, keyed: DataFrame, keys: dict[str, str | None]) -> DataFrame:
    """Rows of a service, and distinct values of each hex key column; null where it has none.

    Each key is counted by itself and as bytes, so a task holds one set of short keys at a time.
    """
    counts = [keyed.agg(F.lit("rows").alias("what"), F.count("*").alias("n"))]
    counts += [keyed.select(F.unhex(key).alias("key")).distinct().agg(F.lit(what).alias("what"), F.count("*").alias("n"))
               for what, key in keys.items() if key]
    return _stack(counts).agg(*[F.max(F.when(F.col("what") == c, F.col("n"))).alias(c) for c in ("rows", *keys)]).select(
        F.lit(name).alias("taxi_type"), "rows", *keys)


def duplicate_key_comparison(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Rows and distinct keys per key convention and service, over all raw rows."""
    parts = []
    for name, df, service, pickup, dropoff in (
            ("yellow", yellow, "Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
            ("green", green, "Green", "lpep_pickup_datetime", "lpep_dropoff_datetime")):
        t = _typed_keys(df, service, pickup, dropoff)
        keyed = t.select(
            surrogate_key(t, ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]).alias("sk"),
            trip_hash(t, ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                          "dropoff_location_id"]).alias("th"),
            row_hash(t, ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                         "dropoff_location_id", "fare_amount", "trip_distance"]).alias("rh"))
        parts.append(_distinct_keys(name, keyed, {"surrogate_keys": "sk", "trip_hashes": "th", "row_hashes": "rh"}))
    f = fhv.select("dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                   F.col("PULocationID").cast("int").alias("pickup_location_id"),
                   F.col("DOLocationID").cast("int").alias("dropoff_location_id"))
    th = trip_hash(f, ["dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                       "dropoff_location_id"])
    parts.append(_distinct_keys("fhv", f.select(th.alias("th")), {"surrogate_keys": None, "trip_hashes": "th", "row_hashes": None}))
    return _stack(parts)


# ---------------------------------------------------------------- jobs (spark, base folder)

def _raw(spark: SparkSession, base: str) -> dict[str, tuple[DataFrame, str]]:
    return {svc: (read_table(spark, base, table), pickup) for svc, (table, pickup, _) in TRIP_TABLES.items()}


def load_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows per service and source file; prints each table's columns and types."""
    tables = {svc: df for svc, (df, _) in _raw(spark, base).items()}
    for name, df in tables.items():
        print(name)
        df.printSchema()
    return load_audit(tables)


def late_arrivals_by_file_job(spark: SparkSession, base: str) -> DataFrame:
    """Per file, rows picked up before or after the file's month."""
    return late_arrivals_by_file(_raw(spark, base))


def source_freshness_job(spark: SparkSession, base: str, as_of: str = "2025-01-03 00:00:00") -> DataFrame:
    """Freshness of each raw table by its newest pickup."""
    tables = {table: (df, pickup) for svc, (df, pickup) in _raw(spark, base).items()
              for table in [TRIP_TABLES[svc][0]]}
    return source_freshness(tables, as_of)


def duplicate_key_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keys per key convention for each service."""
    raw = _raw(spark, base)
    return duplicate_key_comparison(raw["yellow"][0], raw["green"][0], raw["fhv"][0])
