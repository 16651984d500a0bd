"""Row checks on landed trips: failing rows are set aside with their reasons, the rest goes to clean tables.

Each service is read twice, once with the few columns of the quarantine table,
and no row is shuffled: the known zones are a small lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators import writers
from taxilake.operators.lookups import lookup
from taxilake.session import work_path
from taxilake.sources.seeds import ZONE_SCHEMA, read_seed
from taxilake.sources.tables import TRIP_TABLES, read_table, table_path

PROVIDERS = {"yellow": "VendorID", "green": "VendorID", "fhv": "dispatching_base_num"}
REASONS = "_reasons"


def failed_checks(service: str) -> Column:
    """Names of all checks that a row fails, in a fixed order, joined by commas; empty for a clean row."""
    _, pickup, dropoff = TRIP_TABLES[service]
    checks = {
        "no_provider": F.col(PROVIDERS[service]).isNull(),
        "no_pickup_zone": F.col("PULocationID").isNull(),
        "no_dropoff_zone": F.col("DOLocationID").isNull(),
        "unknown_pickup_zone": F.col("PULocationID").isNotNull() & F.col("_pickup_zone").isNull(),
        "unknown_dropoff_zone": F.col("DOLocationID").isNotNull() & F.col("_dropoff_zone").isNull(),
        "time_order": F.col(dropoff) < F.col(pickup),
    }
    return F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in checks.items()])


def checked_trips(raw: DataFrame, service: str, zones: DataFrame) -> DataFrame:
    """Raw trips with the checks that each row fails in ``_reasons``."""
    ids = zones.select(F.col("locationid").alias("id")).distinct()
    df = lookup(raw, ids.select(F.col("id").alias("_pickup_zone")), F.col("PULocationID") == F.col("_pickup_zone"))
    df = lookup(df, ids.select(F.col("id").alias("_dropoff_zone")), F.col("DOLocationID") == F.col("_dropoff_zone"))
    return df.select(*raw.columns, failed_checks(service).alias(REASONS))


def quarantine_trips(spark: SparkSession, raw: dict[str, DataFrame], zones: DataFrame, root: str) -> None:
    """Write ``root/quarantine`` for all services, and ``root/clean_<service>`` with the other rows as they are."""
    held = None
    for service, df in raw.items():
        _, pickup, dropoff = TRIP_TABLES[service]
        checked = checked_trips(df, service, zones)
        writers.overwrite(checked.where(F.col(REASONS) == "").drop(REASONS), f"{root}/clean_{service}")
        part = checked.where(F.col(REASONS) != "").select(
            F.lit(service).alias("taxi_type"), "source_file", "extracted_at", F.col(PROVIDERS[service]).cast("string").alias("provider"),
            F.col(pickup).alias("pickup_datetime"), F.col(dropoff).alias("dropoff_datetime"),
            F.col("PULocationID").cast("int").alias("pickup_location_id"), F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
            F.col(REASONS).alias("reasons"))
        held = part if held is None else held.unionByName(part)
    writers.overwrite(held, f"{root}/quarantine")


def quarantine_landed_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Check every landed trip; return the quarantine table."""
    root = work_path(spark, "checked_trips")
    raw = {service: read_table(spark, base, table) for service, (table, _, _) in TRIP_TABLES.items()}
    quarantine_trips(spark, raw, read_seed(spark, table_path(base, "taxi_zones"), ZONE_SCHEMA), root)
    return writers.read_table(spark, f"{root}/quarantine")
