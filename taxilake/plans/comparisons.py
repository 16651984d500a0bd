"""Reports that hold the warehouse against its raw trips, and reports on tables the marts leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions.casts import to_money
from taxilake.functions.keys import row_hash, surrogate_key, trip_hash
from taxilake.operators import writers
from taxilake.plans import warehouse
from taxilake.plans.audits import _typed_keys
from taxilake.session import work_path
from taxilake.sources.tables import read_table

PICKUPS = {"yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"), "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime")}
REVENUE = "decimal(28,3)"


def _month(column: str) -> F.Column:
    return F.trunc(F.to_date(column), "month")


def revenue_drift(raw: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Trips and revenue per month and service: raw, without a vendor, in the fact, and removed by deduplication."""
    rows = None
    for service, df in raw.items():
        part = df.select(_month(PICKUPS[service][0]).alias("revenue_month"), F.lit(service.capitalize()).alias("service_type"),
                         F.col("VendorID").isNull().alias("no_vendor"), F.coalesce(to_money("total_amount"), F.lit(0)).alias("amount"))
        rows = part if rows is None else rows.union(part)
    all_raw = rows.groupBy("revenue_month", "service_type").agg(
        F.count("*").alias("raw_trips"), F.sum("amount").cast(REVENUE).alias("raw_revenue"),
        F.count_if("no_vendor").alias("no_vendor_trips"),
        F.coalesce(F.sum(F.when(F.col("no_vendor"), F.col("amount"))), F.lit(0)).cast(REVENUE).alias("no_vendor_revenue"))
    kept = fact.groupBy(_month("pickup_datetime").alias("revenue_month"), "service_type").agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    both = all_raw.join(kept, ["revenue_month", "service_type"], "left").withColumns({
        "fact_trips": F.coalesce("n", F.lit(0).cast("long")), "fact_revenue": F.coalesce("amount", F.lit(0)).cast(REVENUE)})
    return both.withColumns({
        "dedup_trips": F.expr("raw_trips - no_vendor_trips - fact_trips"),
        "dedup_revenue": F.expr("raw_revenue - no_vendor_revenue - fact_revenue").cast(REVENUE),
    }).select(*all_raw.columns, "fact_trips", "fact_revenue", "dedup_trips", "dedup_revenue")


def _key_counts(keys: DataFrame, key: str, other: str) -> DataFrame:
    """Distinct values of ``key``, and of both keys together, in each month.

    Rows are sorted by both keys within the shuffle by the first, so each is
    sent once and compared with the row before it; no set of keys is held.
    """
    before = F.lag(other).over(Window.partitionBy("pickup_month", key).orderBy(other))
    return (keys.select("pickup_month", before.alias("before"), F.col(other).alias("other")).groupBy("pickup_month")
            .agg(F.count_if(F.col("before").isNull()).alias(key),
                 F.count_if(~F.col("before").eqNullSafe(F.col("other"))).alias("__".join(sorted([key, other])))))


def key_disagreement(raw: dict[str, DataFrame]) -> DataFrame:
    """Trips per service and month that one key convention keeps apart and another merges.

    Under one merged key, the other convention sees as many trips as it has
    keys there; all but one of them are lost by merging.
    """
    names = ["surrogate_key", "trip_hash", "row_hash"]
    pairs = [(a, b) for a in names for b in names if a != b]
    out = None
    for service, df in raw.items():
        t = _typed_keys(df, service.capitalize(), *PICKUPS[service])
        trip = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
        keys = t.select(_month("pickup_datetime").alias("pickup_month"), *[F.unhex(k).alias(n) for n, k in {
            "surrogate_key": surrogate_key(t, ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]),
            "trip_hash": trip_hash(t, trip), "row_hash": row_hash(t, [*trip, "fare_amount", "trip_distance"])}.items()])
        found = [_key_counts(keys, a, b) for a, b in zip(names, names[1:] + names[:1])]
        counts = found[0].unionByName(found[1], allowMissingColumns=True).unionByName(found[2], allowMissingColumns=True)
        counts = counts.groupBy("pickup_month").agg(*[F.max(c).alias(c) for c in counts.columns if c != "pickup_month"])
        rows = F.array(*[F.struct(F.lit(a).alias("kept_by"), F.lit(b).alias("merged_by"),
                                  (F.col("__".join(sorted([a, b]))) - F.col(b)).alias("trips")) for a, b in pairs])
        part = counts.select(F.lit(service).alias("taxi_type"), "pickup_month", F.inline(rows))
        out = part if out is None else out.union(part)
    return out


def zone_travel_matrix(fact: DataFrame) -> DataFrame:
    """Trips, share of the pickup zone's trips, and median duration and price for each pair of zones."""
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.max("pickup_zone").alias("pickup_zone"), F.max("dropoff_zone").alias("dropoff_zone"), F.count("*").alias("trips"),
        F.median(F.col("trip_duration_minutes").cast("double")).alias("median_duration_minutes"),
        F.median(F.col("total_amount").cast("double")).alias("median_total_amount"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_location_id"))
    return pairs.select("pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone", "trips",
                        share.alias("pickup_share"), "median_duration_minutes", "median_total_amount")


def monthly_base_dispatches(staged: DataFrame) -> DataFrame:
    """Dispatches, shared rides, active days and pickup zones of each for-hire base and month; repeated rows count once."""
    trip = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    once = (staged.groupBy(F.upper(F.trim("dispatching_base_num")).alias("dispatching_base_num"), *trip)
            .agg(F.max(F.coalesce(F.col("sr_flag").cast("string") == "1", F.lit(False))).alias("shared")))
    return once.groupBy("dispatching_base_num", _month("pickup_datetime").alias("dispatch_month")).agg(
        F.count("*").alias("dispatches"), F.count_if("shared").alias("shared_dispatches"),
        F.count_distinct(F.to_date("pickup_datetime")).alias("active_days"), F.count_distinct("pickup_location_id").alias("pickup_zones"))


# ---------------------------------------------------------------- jobs (spark, base folder)

def revenue_drift_job(spark: SparkSession, base: str) -> DataFrame:
    """What deduplication removes from monthly revenue."""
    inputs = warehouse.load_inputs(spark, base)
    return revenue_drift({s: inputs[s] for s in PICKUPS}, warehouse.build_fact(inputs))


def key_disagreement_job(spark: SparkSession, base: str) -> DataFrame:
    """Where the three trip keys disagree, over all raw trips."""
    return key_disagreement({s: read_table(spark, base, f"{s}_tripdata") for s in PICKUPS})


def zone_travel_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    """The travel matrix over the whole trip fact."""
    return zone_travel_matrix(warehouse.build_fact(warehouse.load_inputs(spark, base)))


def monthly_base_dispatches_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the monthly activity of all for-hire bases; return the table."""
    path = work_path(spark, "monthly_base_dispatches")
    writers.overwrite(monthly_base_dispatches(warehouse.stage_fhv(read_table(spark, base, "fhv_tripdata"))), path)
    return writers.read_table(spark, path)
