"""Single-node SQL statements of the warehouse models, used as test oracles.

They run on DuckDB over the raw tables registered as views under their
names and state, row by row, what the Spark models must return.
"""

SURROGATE_NULL = "'_dbt_utils_surrogate_key_null_'"


def _money(c: str) -> str:
    return f"CAST({c} AS DECIMAL(18,3)) AS {c}"


def _code(c: str, alias: str) -> str:
    return f"TRY_CAST(round(TRY_CAST({c} AS DOUBLE)) AS INTEGER) AS {alias}"


_CHARGES_GREEN = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                  "improvement_surcharge", "total_amount"]
_CHARGES_YELLOW = [c for c in _CHARGES_GREEN if c != "ehail_fee"]

STAGE_GREEN_TRIPS_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, {_code('RatecodeID', 'rate_code_id')},
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, {_money('trip_distance')},
       {_code('trip_type', 'trip_type')}, {', '.join(_money(c) for c in _CHARGES_GREEN)},
       {_code('payment_type', 'payment_type')}
FROM green_tripdata WHERE VendorID IS NOT NULL
"""

STAGE_YELLOW_TRIPS_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, {_money('trip_distance')},
       {', '.join(_money(c) for c in _CHARGES_YELLOW)}, CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_tripdata WHERE VendorID IS NOT NULL
"""

STAGE_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
"""

_UNION_COLUMNS = ("vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, "
                  "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, "
                  "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, "
                  "total_amount, payment_type")

UNION_TRIPS_SQL = f"""
SELECT {_UNION_COLUMNS}, 'Green' AS service_type FROM ({STAGE_GREEN_TRIPS_SQL})
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, 1 AS trip_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, CAST(0 AS DECIMAL(18,3)) AS ehail_fee, improvement_surcharge, total_amount,
       payment_type, 'Yellow' AS service_type
FROM ({STAGE_YELLOW_TRIPS_SQL})
"""


def _ts_key(c: str) -> str:
    return (f"CASE WHEN microsecond({c}) % 1000000 <> 0 THEN strftime({c}, '%Y-%m-%d %H:%M:%S.%f') "
            f"ELSE strftime({c}, '%Y-%m-%d %H:%M:%S') END")


_DEDUP_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in [
    "dropoff_datetime", "dropoff_location_id", "total_amount", "rate_code_id", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "payment_type", "trip_type", "store_and_fwd_flag"])

ENRICH_DEDUP_TRIPS_SQL = f"""
WITH u AS ({UNION_TRIPS_SQL}),
d AS (SELECT * FROM u QUALIFY row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type ORDER BY {_DEDUP_ORDER}) = 1)
SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), {SURROGATE_NULL}),
                     coalesce({_ts_key('pickup_datetime')}, {SURROGATE_NULL}),
                     coalesce(CAST(pickup_location_id AS VARCHAR), {SURROGATE_NULL}),
                     coalesce(service_type, {SURROGATE_NULL}))) AS trip_id,
       vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       coalesce(d.payment_type, 0) AS payment_type, coalesce(p.description, 'Unknown') AS payment_type_description
FROM d LEFT JOIN payment_type_lookup p ON coalesce(d.payment_type, 0) = p.payment_type
"""

BUILD_TRIP_FACT_SQL = f"""
WITH t AS ({ENRICH_DEDUP_TRIPS_SQL})
SELECT trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, pz.borough AS pickup_borough,
       pz.zone AS pickup_zone, dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime))
         AS trip_duration_minutes,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       payment_type, payment_type_description
FROM t LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.locationid
       LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.locationid
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH f AS ({BUILD_TRIP_FACT_SQL})
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(sum(fare_amount) AS DOUBLE) AS revenue_monthly_fare,
       CAST(sum(extra) AS DOUBLE) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DOUBLE) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DOUBLE) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DOUBLE) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DOUBLE) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DOUBLE) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM f GROUP BY 1, 2, 3
"""

ANNUAL_ZONE_REVENUE_SQL = f"""
SELECT pickup_zone, sum(revenue_monthly_total_amount) AS revenue_year_total_amount
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND year(revenue_month) = 2024
GROUP BY pickup_zone ORDER BY revenue_year_total_amount DESC, pickup_zone
"""

MONTHLY_SERVICE_TRIPS_SQL = f"""
SELECT DATE '2024-10-01' AS revenue_month, CAST(sum(total_monthly_trips) AS BIGINT) AS trips
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month = DATE '2024-10-01'
"""

MART_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({MONTHLY_ZONE_REVENUE_SQL})"

DIM_ZONES_SQL = "SELECT locationid AS location_id, borough, zone, service_zone FROM taxi_zones"

DIM_VENDORS_SQL = f"""
SELECT DISTINCT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
                                          WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({BUILD_TRIP_FACT_SQL})
"""

TRIPS_UNDER_WAY_SQL = f"""
WITH f AS (SELECT * FROM ({BUILD_TRIP_FACT_SQL}) WHERE dropoff_datetime > pickup_datetime),
ends AS (SELECT service_type, pickup_datetime AS t, 1 AS change FROM f UNION ALL SELECT service_type, dropoff_datetime, -1 FROM f),
steps AS (SELECT service_type, t, sum(change) AS change FROM (
            FROM ends UNION ALL
            SELECT service_type, unnest(generate_series(date_trunc('hour', min(t)), max(t), INTERVAL 1 HOUR)), 0 FROM ends GROUP BY 1)
          GROUP BY ALL),
counts AS (SELECT service_type, t, sum(change) OVER w AS n, lead(t) OVER w AS until FROM steps WINDOW w AS (PARTITION BY service_type ORDER BY t))
SELECT service_type, date_trunc('hour', t) AS hour_start, CAST(max(n) AS BIGINT) AS peak_trips, first(t ORDER BY n DESC, t) AS peak_at,
       sum(n * date_diff('microsecond', t, until)) / 6e7 AS trip_minutes
FROM counts WHERE n > 0 GROUP BY 1, 2
"""


def _contents(target: str, model: str, sql: str, where: str = "true") -> str:
    pickup = "NULL::TIMESTAMP" if model.startswith(("dim", "monthly")) else "{}(pickup_datetime)"
    total = {"monthly_zone_revenue": "sum(revenue_monthly_total_amount)"}.get(
        model, "NULL" if model.startswith("dim") or model == "stage_fhv_trips" else "sum(total_amount)")
    return (f"SELECT '{target}' AS target, '{model}' AS model, count(*) AS row_count, {pickup.format('min')} AS first_pickup, "
            f"{pickup.format('max')} AS last_pickup, CAST({total} AS DOUBLE) AS total_amount FROM ({sql}) WHERE {where}")


_ONE_MONTH = "pickup_datetime >= '2023-01-01' AND pickup_datetime < '2023-02-01'"
_TRIP_MODELS = {"stage_green_trips": STAGE_GREEN_TRIPS_SQL, "stage_yellow_trips": STAGE_YELLOW_TRIPS_SQL, "stage_fhv_trips": STAGE_FHV_TRIPS_SQL,
                "union_trips": UNION_TRIPS_SQL, "enrich_dedup_trips": ENRICH_DEDUP_TRIPS_SQL, "build_trip_fact": BUILD_TRIP_FACT_SQL}

# Copies of a trip share their pickup time, so a target of one month holds that month's rows of the whole warehouse.
BUILD_WAREHOUSE_TARGETS_SQL = " UNION ALL ".join([
    *[_contents("prod", m, s) for m, s in _TRIP_MODELS.items()], *[_contents("dev", m, s, _ONE_MONTH) for m, s in _TRIP_MODELS.items()],
    *[_contents(t, "dim_zones", DIM_ZONES_SQL) for t in ("prod", "dev")],
    _contents("prod", "dim_vendors", DIM_VENDORS_SQL),
    _contents("dev", "dim_vendors", f"SELECT DISTINCT vendor_id FROM ({BUILD_TRIP_FACT_SQL}) WHERE {_ONE_MONTH}"),
    _contents("prod", "monthly_zone_revenue", MONTHLY_ZONE_REVENUE_SQL),
    _contents("dev", "monthly_zone_revenue", MONTHLY_ZONE_REVENUE_SQL, "revenue_month = DATE '2023-01-01'")])


def _quarantined(service: str, provider: str, pickup: str, dropoff: str) -> str:
    return f"""
SELECT '{service}' AS taxi_type, source_file, extracted_at, CAST({provider} AS VARCHAR) AS provider, {pickup} AS pickup_datetime,
       {dropoff} AS dropoff_datetime, CAST(PULocationID AS INT) AS pickup_location_id, CAST(DOLocationID AS INT) AS dropoff_location_id,
       concat_ws(',', CASE WHEN {provider} IS NULL THEN 'no_provider' END, CASE WHEN PULocationID IS NULL THEN 'no_pickup_zone' END,
                 CASE WHEN DOLocationID IS NULL THEN 'no_dropoff_zone' END,
                 CASE WHEN PULocationID NOT IN (SELECT locationid FROM taxi_zones) THEN 'unknown_pickup_zone' END,
                 CASE WHEN DOLocationID NOT IN (SELECT locationid FROM taxi_zones) THEN 'unknown_dropoff_zone' END,
                 CASE WHEN {dropoff} < {pickup} THEN 'time_order' END) AS reasons
FROM {service}_tripdata WHERE reasons <> ''"""


QUARANTINE_LANDED_TRIPS_SQL = " UNION ALL ".join([
    _quarantined("yellow", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    _quarantined("green", "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    _quarantined("fhv", "dispatching_base_num", "pickup_datetime", "dropoff_datetime")])
