"""Warehouse: raw trips -> staging -> deduplicated trips -> star schema -> marts.

The path from raw files to the monthly revenue mart is one lazy plan: the
dedup and the mart aggregation are the only shuffles, and the three lookups
(payments, pickup zones, dropoff zones) are broadcast after a size check.
Jobs that must store a table write it under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.casts import MONEY, lenient_code, to_money
from taxilake.functions.keys import surrogate_key
from taxilake.functions.time import duration_minutes, month_start
from taxilake.operators import quality as Q
from taxilake.operators import writers
from taxilake.operators.dedup import keep_first
from taxilake.operators.lookups import lookup
from taxilake.session import work_path
from taxilake.sources.seeds import WAREHOUSE_PAYMENT_SCHEMA, ZONE_SCHEMA, read_seed
from taxilake.sources.tables import read_table, table_path

CHARGES_GREEN = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]
CHARGES_YELLOW = [c for c in CHARGES_GREEN if c != "ehail_fee"]

# Vendor ids and company names of the vendor dimension; other ids have no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

# Declared columns of the trip fact, in order: the write stops on any mismatch.
FACT_CONTRACT = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"), ("rate_code_id", "int"),
    ("pickup_location_id", "int"), ("pickup_borough", "string"), ("pickup_zone", "string"),
    ("dropoff_location_id", "int"), ("dropoff_borough", "string"), ("dropoff_zone", "string"),
    ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"), ("passenger_count", "int"), ("trip_distance", "decimal(18,3)"),
    ("trip_type", "int"), ("trip_duration_minutes", "bigint"), ("fare_amount", "decimal(18,3)"),
    ("extra", "decimal(18,3)"), ("mta_tax", "decimal(18,3)"), ("tip_amount", "decimal(18,3)"),
    ("tolls_amount", "decimal(18,3)"), ("ehail_fee", "decimal(18,3)"),
    ("improvement_surcharge", "decimal(18,3)"), ("total_amount", "decimal(18,3)"),
    ("payment_type", "int"), ("payment_type_description", "string"),
]
FACT_PARTITION = "pickup_month"
NULL_ZONE = "Unknown Zone"


# ---------------------------------------------------------------- staging

def stage_green(raw: DataFrame, dev_interval: tuple[str, str] | None = None) -> DataFrame:
    """Raw green rows with a vendor, typed into the 19-column staging shape.

    Code text ('1' or '1.0') is read leniently; charges become decimal(18,3).
    ``dev_interval`` optionally keeps only pickups in ``[start, end)``.
    """
    df = raw.filter(F.col("VendorID").isNotNull())
    if dev_interval:
        df = df.filter(writers.interval_predicate("lpep_pickup_datetime", *dev_interval))
    return df.select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        lenient_code("RatecodeID").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int"),
        to_money("trip_distance").alias("trip_distance"),
        lenient_code("trip_type").alias("trip_type"),
        *[to_money(c).alias(c) for c in CHARGES_GREEN],
        lenient_code("payment_type").alias("payment_type"),
    )


def stage_yellow(raw: DataFrame, dev_interval: tuple[str, str] | None = None) -> DataFrame:
    """Raw yellow rows with a vendor, typed into the 17-column staging shape."""
    df = raw.filter(F.col("VendorID").isNotNull())
    if dev_interval:
        df = df.filter(writers.interval_predicate("tpep_pickup_datetime", *dev_interval))
    return df.select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int"),
        to_money("trip_distance").alias("trip_distance"),
        *[to_money(c).alias(c) for c in CHARGES_YELLOW],
        F.col("payment_type").cast("int"),
    )


def stage_fhv(raw: DataFrame, dev_interval: tuple[str, str] | None = None) -> DataFrame:
    """Raw for-hire rows with a dispatching base (text kept exactly), seven columns."""
    df = raw.filter(F.col("dispatching_base_num").isNotNull())
    if dev_interval:
        df = df.filter(writers.interval_predicate("pickup_datetime", *dev_interval))
    return df.select(
        "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


UNION_COLUMNS = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime",
                 "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
                 *CHARGES_GREEN, "payment_type", "service_type"]


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one 20-column shape with a service label."""
    g = green.withColumn("service_type", F.lit("Green"))
    y = (yellow.withColumn("trip_type", F.lit(1).cast("int"))
         .withColumn("ehail_fee", F.lit(0).cast(MONEY))
         .withColumn("service_type", F.lit("Yellow")))
    return g.select(UNION_COLUMNS).unionByName(y.select(UNION_COLUMNS))


DEDUP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]


# The copy of a trip that stays has the first of these, nulls last: the earliest dropoff, then the
# smallest dropoff zone and total. The remaining columns break any further tie so reruns agree.
DEDUP_ORDER = ["dropoff_datetime", "dropoff_location_id", "total_amount", "rate_code_id", "passenger_count",
               "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
               "improvement_surcharge", "payment_type", "trip_type", "store_and_fwd_flag"]


def enrich_dedup(unioned: DataFrame, payments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (vendor, pickup time, pickup zone, service) with a surrogate id.

    Columns named in ``keep`` pass through behind the others.
    """
    deduped = keep_first(unioned, DEDUP_KEY, [F.col(c).asc_nulls_last() for c in DEDUP_ORDER])
    keyed = (deduped.withColumn("trip_id", surrogate_key(deduped, DEDUP_KEY))
             .withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0))))
    labels = payments.select(F.col("payment_type"), F.col("description").alias("payment_type_description"))
    joined = lookup(keyed, labels, "payment_type", "left")
    return joined.select(
        "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
        "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
        "trip_type", *CHARGES_GREEN, "payment_type",
        F.coalesce(F.col("payment_type_description"), F.lit("Unknown")).alias("payment_type_description"), *keep)


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup as the zone dimension, text exactly as stored."""
    return zones.select(F.col("locationid").cast("int").alias("location_id"), "borough", "zone", "service_zone")


def fact_trips(trips: DataFrame, zones_dim: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated trips with pickup and dropoff zones and a duration in minutes.

    Unknown zone ids keep the trip with null names. Columns named in ``keep``
    pass through behind the others.
    """
    pu = zones_dim.select(F.col("location_id").alias("pickup_location_id"),
                          F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = zones_dim.select(F.col("location_id").alias("dropoff_location_id"),
                          F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    df = lookup(lookup(trips, pu, "pickup_location_id"), do, "dropoff_location_id")
    df = df.withColumn("trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))
    return df.select(*[name for name, _ in FACT_CONTRACT], *keep)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Distinct vendors seen in the fact, with company names (unknown ids get null)."""
    name = F.lit(None).cast("string")
    for vid, label in sorted(VENDOR_NAMES.items(), reverse=True):
        name = F.when(F.col("vendor_id") == vid, F.lit(label)).otherwise(name)
    return fact.select("vendor_id").distinct().select("vendor_id", name.alias("vendor_name"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue mart by (pickup zone name, month, service).

    Zone ids sharing a name pool into one row; a missing name reads 'Unknown Zone'.
    Sums are exact decimal sums returned as double; means skip nulls.
    """
    names = {"fare_amount": "fare", "extra": "extra", "mta_tax": "mta_tax", "tip_amount": "tip_amount",
             "tolls_amount": "tolls_amount", "ehail_fee": "ehail_fee",
             "improvement_surcharge": "improvement_surcharge", "total_amount": "total_amount"}
    grouped = fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit(NULL_ZONE)).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"))
    return grouped.agg(
        *[F.sum(c).cast("double").alias(f"revenue_monthly_{n}") for c, n in names.items()],
        F.count("*").cast("bigint").alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        (F.sum("trip_distance") / F.count("trip_distance")).cast("double").alias("avg_monthly_trip_distance"),
    )


def annual_zone_revenue(mart: DataFrame, service: str, year: int) -> DataFrame:
    """Pickup zones ranked by a service's yearly revenue, largest first, no limit."""
    return (mart.filter((F.col("service_type") == service) & (F.year("revenue_month") == year))
            .groupBy("pickup_zone")
            .agg(F.sum("revenue_monthly_total_amount").alias("revenue_year_total_amount"))
            .orderBy(F.col("revenue_year_total_amount").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()))


def monthly_service_trips(mart: DataFrame, service: str, month: str) -> DataFrame:
    """Trips of one service in one month (``month`` as yyyy-MM)."""
    first_day = F.to_date(F.lit(f"{month}-01"))
    return (mart.filter((F.col("service_type") == service) & (F.col("revenue_month") == first_day))
            .agg(F.sum("total_monthly_trips").cast("bigint").alias("trips"))
            .select(first_day.alias("revenue_month"), "trips"))


# ---------------------------------------------------------------- inputs

def load_inputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Raw trips and lookups of the warehouse from a folder of landed tables."""
    return {
        "green": read_table(spark, base, "green_tripdata"),
        "yellow": read_table(spark, base, "yellow_tripdata"),
        "fhv": read_table(spark, base, "fhv_tripdata"),
        "zones": read_seed(spark, table_path(base, "taxi_zones"), ZONE_SCHEMA),
        "payments": read_seed(spark, table_path(base, "payment_type_lookup"), WAREHOUSE_PAYMENT_SCHEMA),
    }


def build_enriched(inputs: dict[str, DataFrame]) -> DataFrame:
    unioned = union_trips(stage_green(inputs["green"]), stage_yellow(inputs["yellow"]))
    return enrich_dedup(unioned, inputs["payments"])


def build_fact(inputs: dict[str, DataFrame]) -> DataFrame:
    return fact_trips(build_enriched(inputs), dim_zones(inputs["zones"]))


def fact_contract_rows(fact: DataFrame) -> list[tuple]:
    actual = [(f.name, f.dataType.simpleString()) for f in fact.schema.fields]
    return Q.schema_contract(actual, FACT_CONTRACT)


def write_fact(spark: SparkSession, fact: DataFrame, path: str) -> None:
    """Full refresh of the fact, partitioned by pickup month; stops on a contract mismatch."""
    failed = [r for r in fact_contract_rows(fact) if r[3] != "pass"]
    if failed:
        raise Q.ContractError(f"trip fact columns differ from the contract: {failed}")
    writers.overwrite(with_month_partition(fact), path, FACT_PARTITION, ["pickup_datetime"])


def with_month_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(FACT_PARTITION, F.date_format("pickup_datetime", "yyyy-MM"))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return writers.read_table(spark, path, merge_schema=True).select([n for n, _ in FACT_CONTRACT])


def incremental_fact(spark: SparkSession, fact: DataFrame, path: str) -> None:
    """Merge trips newer than the table's latest pickup, upserting on ``trip_id``.

    A missing or empty table counts as a first run and takes every row. Late
    trips and trips at exactly the latest pickup are not added.
    """
    newest = None
    if writers.table_exists(spark, path):
        newest = writers.read_table(spark, path).agg(F.max("pickup_datetime")).first()[0]
    # The wall-clock value returns as text so no time zone touches it.
    batch = fact if newest is None else fact.filter(
        F.col("pickup_datetime") > F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz"))
    failed = [r for r in fact_contract_rows(fact) if r[3] != "pass"]
    if failed:
        raise Q.ContractError(f"trip fact columns differ from the contract: {failed}")
    writers.upsert(spark, with_month_partition(batch), path, ["trip_id"], FACT_PARTITION, ["pickup_datetime"])


# ---------------------------------------------------------------- jobs (spark, base folder)

def stage_green_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed green staging rows."""
    return stage_green(read_table(spark, base, "green_tripdata"))


def stage_yellow_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed yellow staging rows."""
    return stage_yellow(read_table(spark, base, "yellow_tripdata"))


def stage_fhv_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed for-hire staging rows."""
    return stage_fhv(read_table(spark, base, "fhv_tripdata"))


def union_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Green and yellow staging rows stacked with a service label."""
    inputs = load_inputs(spark, base)
    return union_trips(stage_green(inputs["green"]), stage_yellow(inputs["yellow"]))


def enrich_dedup_trips_job(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, keyed and payment-labelled trips."""
    return build_enriched(load_inputs(spark, base))


def dim_zones_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the zone dimension and read it back."""
    path = work_path(spark, "dim_zones")
    writers.overwrite(dim_zones(load_inputs(spark, base)["zones"]), path)
    return spark.read.parquet(path)


def build_trip_fact_job(spark: SparkSession, base: str) -> DataFrame:
    """Build, check and write the trip fact (partitioned by pickup month); read it back."""
    path = work_path(spark, "fact_trips")
    write_fact(spark, build_fact(load_inputs(spark, base)), path)
    return read_fact(spark, path)


def incremental_trip_fact_job(spark: SparkSession, base: str, cutoff_month: str = "2024-06") -> DataFrame:
    """Two runs into one table: files up to ``cutoff_month`` first, then everything."""
    inputs = load_inputs(spark, base)
    path = work_path(spark, "fact_trips_incremental")
    early = dict(inputs)
    for svc in ("green", "yellow"):
        month = F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2})", 1)
        early[svc] = inputs[svc].filter(month <= F.lit(cutoff_month))
    incremental_fact(spark, build_fact(early), path)
    incremental_fact(spark, build_fact(inputs), path)
    return read_fact(spark, path)


def dim_vendors_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the vendor dimension derived from the fact and read it back."""
    path = work_path(spark, "dim_vendors")
    writers.overwrite(dim_vendors(build_fact(load_inputs(spark, base))), path)
    return spark.read.parquet(path)


def monthly_zone_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the monthly revenue mart and read it back."""
    path = work_path(spark, "monthly_zone_revenue")
    writers.overwrite(monthly_zone_revenue(build_fact(load_inputs(spark, base))), path)
    return spark.read.parquet(path)


def annual_zone_revenue_job(spark: SparkSession, base: str, service: str = "Green", year: int = 2024) -> DataFrame:
    """Zones ranked by a service's revenue in one year (one lazy plan from raw files)."""
    return annual_zone_revenue(monthly_zone_revenue(build_fact(load_inputs(spark, base))), service, year)


def monthly_service_trips_job(spark: SparkSession, base: str, service: str = "Green",
                              month: str = "2024-10") -> DataFrame:
    """Trips of one service in one month, from the mart."""
    return monthly_service_trips(monthly_zone_revenue(build_fact(load_inputs(spark, base))), service, month)


def mart_row_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Number of rows of the monthly revenue mart."""
    mart = monthly_zone_revenue(build_fact(load_inputs(spark, base)))
    return mart.agg(F.count("*").cast("bigint").alias("row_count"))


def fact_contract_check_job(spark: SparkSession, base: str) -> DataFrame:
    """The fact's columns against the declared 27-column contract."""
    rows = fact_contract_rows(build_fact(load_inputs(spark, base)))
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string")


def warehouse_tests_job(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse's declared data tests over its built tables, with violations."""
    inputs = load_inputs(spark, base)
    root = work_path(spark, "warehouse")
    enriched_path, fact_path = f"{root}/trips", f"{root}/fact_trips"
    writers.overwrite(build_enriched(inputs), enriched_path)
    enriched = spark.read.parquet(enriched_path)
    write_fact(spark, fact_trips(enriched, dim_zones(inputs["zones"])), fact_path)
    fact = read_fact(spark, fact_path)
    zones = dim_zones(inputs["zones"])
    vendors = dim_vendors(fact)
    mart = monthly_zone_revenue(fact)
    staged = stage_green(inputs["green"])
    payments = inputs["payments"]
    services = ["Green", "Yellow"]
    trip_cols = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]

    def labelled(model: str, checks: DataFrame) -> DataFrame:
        return checks.select(F.lit(model).alias("model"), "test", "column_name", "violations")

    parts = [
        labelled("stage_green_trips", Q.run_row_checks(staged, [Q.not_null("vendor_id"),
                                                                Q.not_null("pickup_datetime")])),
    ]
    for model, df in (("enrich_dedup_trips", enriched), ("build_trip_fact", fact)):
        parts.append(labelled(model, Q.run_row_checks(
            df, [Q.not_null(c) for c in trip_cols] + [Q.accepted_values("service_type", services)])))
        parts.append(labelled(model, Q.unique(df, "trip_id")))
    parts += [
        labelled("build_trip_fact", Q.relationships(fact, "pickup_location_id", zones, "location_id")),
        labelled("build_trip_fact", Q.relationships(fact, "dropoff_location_id", zones, "location_id")),
        labelled("monthly_zone_revenue", Q.run_row_checks(mart, [
            Q.not_null(c) for c in ["pickup_zone", "revenue_month", "service_type",
                                    "revenue_monthly_total_amount", "total_monthly_trips"]]
            + [Q.accepted_values("service_type", services)])),
        labelled("monthly_zone_revenue", Q.unique_combination(mart, ["pickup_zone", "revenue_month",
                                                                     "service_type"])),
        labelled("dim_zones", Q.run_row_checks(zones, [Q.not_null("location_id")])),
        labelled("dim_zones", Q.unique(zones, "location_id")),
        labelled("dim_vendors", Q.run_row_checks(vendors, [Q.not_null("vendor_id")])),
        labelled("dim_vendors", Q.unique(vendors, "vendor_id")),
        labelled("payment_type_lookup", Q.run_row_checks(payments, [Q.not_null("payment_type")])),
        labelled("payment_type_lookup", Q.unique(payments, "payment_type")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return Q.with_status(out)
