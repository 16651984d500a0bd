"""Single-node SQL statements of the interval pipeline for March 2024 (test oracles)."""

_START, _END = "TIMESTAMP '2024-03-01 00:00:00'", "TIMESTAMP '2024-04-01 00:00:00'"


def _hash(first: str) -> str:
    parts = [f"coalesce(CAST({first} AS VARCHAR), '')", "coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')",
             "coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')",
             "coalesce(CAST(pickup_location_id AS VARCHAR), '')", "coalesce(CAST(dropoff_location_id AS VARCHAR), '')"]
    return f"md5(concat_ws('||', {', '.join(parts)}))"


def _order(cols: list[str]) -> str:
    return ", ".join(["extracted_at DESC NULLS LAST", "source_file DESC NULLS LAST"]
                     + [f"{c} ASC NULLS LAST" for c in cols])


_CODE = "TRY_CAST(round(TRY_CAST({c} AS DOUBLE)) AS INTEGER)"

CLEAN_YELLOW_INTERVAL_SQL = f"""
WITH t AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, passenger_count, trip_distance,
         CASE WHEN fare_amount >= 0 THEN fare_amount END AS fare_amount, extra, mta_tax,
         CASE WHEN tip_amount >= 0 THEN tip_amount END AS tip_amount, tolls_amount, improvement_surcharge,
         CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount, payment_type,
         CAST(replace(extracted_at, 'Z', '') AS TIMESTAMP) AS extracted_at, source_file, taxi_type
  FROM yellow_tripdata
  WHERE tpep_pickup_datetime >= {_START} AND tpep_pickup_datetime < {_END}
    AND VendorID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
k AS (SELECT {_hash('vendor_id')} AS trip_id, * FROM t),
d AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_order([
    'fare_amount', 'total_amount', 'tip_amount', 'extra', 'mta_tax', 'tolls_amount', 'improvement_surcharge',
    'passenger_count', 'trip_distance', 'rate_code_id', 'payment_type', 'store_and_fwd_flag', 'taxi_type'])}) = 1)
SELECT trip_id, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, p.payment_type_name,
       extracted_at, source_file, taxi_type
FROM d LEFT JOIN payment_lookup p ON d.payment_type = p.payment_type_id
"""

CLEAN_GREEN_INTERVAL_SQL = f"""
WITH t AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id, {_CODE.format(c='RatecodeID')} AS rate_code_id,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, passenger_count, trip_distance, {_CODE.format(c='trip_type')} AS trip_type,
         CASE WHEN fare_amount >= 0 THEN fare_amount END AS fare_amount, extra, mta_tax,
         CASE WHEN tip_amount >= 0 THEN tip_amount END AS tip_amount, tolls_amount, ehail_fee,
         improvement_surcharge, CASE WHEN total_amount >= 0 THEN total_amount END AS total_amount,
         {_CODE.format(c='payment_type')} AS payment_type,
         CAST(replace(extracted_at, 'Z', '') AS TIMESTAMP) AS extracted_at, source_file, taxi_type
  FROM green_tripdata
  WHERE lpep_pickup_datetime >= {_START} AND lpep_pickup_datetime < {_END}
    AND VendorID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
k AS (SELECT {_hash('vendor_id')} AS trip_id, * FROM t),
d AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_order([
    'fare_amount', 'total_amount', 'tip_amount', 'extra', 'mta_tax', 'tolls_amount', 'ehail_fee',
    'improvement_surcharge', 'passenger_count', 'trip_distance', 'rate_code_id', 'trip_type', 'payment_type',
    'store_and_fwd_flag', 'taxi_type'])}) = 1)
SELECT trip_id, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
       p.payment_type_name, extracted_at, source_file, taxi_type
FROM d LEFT JOIN payment_lookup p ON d.payment_type = p.payment_type_id
"""

CLEAN_FHV_INTERVAL_SQL = f"""
WITH t AS (
  SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID AS pickup_location_id,
         DOLocationID AS dropoff_location_id, SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number,
         CAST(replace(extracted_at, 'Z', '') AS TIMESTAMP) AS extracted_at, source_file, taxi_type
  FROM fhv_tripdata
  WHERE pickup_datetime >= {_START} AND pickup_datetime < {_END}
    AND dispatching_base_num IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
k AS (SELECT {_hash('dispatching_base_num')} AS trip_id, * FROM t)
SELECT trip_id, dispatching_base_num, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       sr_flag, affiliated_base_number, extracted_at, source_file, taxi_type
FROM k QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_order(['sr_flag', 'affiliated_base_number',
                                                                         'taxi_type'])}) = 1
"""

DAILY_TRIPS_REPORT_SQL = f"""
WITH r AS (
  SELECT pickup_datetime, taxi_type, payment_type_name, total_amount, fare_amount, tip_amount, trip_distance
  FROM ({CLEAN_YELLOW_INTERVAL_SQL})
  UNION ALL
  SELECT pickup_datetime, taxi_type, payment_type_name, total_amount, fare_amount, tip_amount, trip_distance
  FROM ({CLEAN_GREEN_INTERVAL_SQL})
  UNION ALL
  SELECT pickup_datetime, taxi_type, 'unknown', 0.0, 0.0, 0.0, 0.0 FROM ({CLEAN_FHV_INTERVAL_SQL}))
SELECT CAST(pickup_datetime AS DATE) AS report_date, taxi_type, payment_type_name, count(*) AS trip_count,
       sum(total_amount) AS total_amount, sum(fare_amount) AS total_fare_amount, sum(tip_amount) AS total_tip_amount,
       sum(trip_distance) AS total_trip_distance, avg(trip_distance) AS avg_trip_distance
FROM r GROUP BY 1, 2, 3
"""
