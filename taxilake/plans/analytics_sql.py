"""Single-node SQL statements of the ad-hoc questions and load audits (test oracles)."""

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS cnt FROM green_tripdata
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-12-01 00:00:00'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DISTANCE_SQL = """
SELECT lpep_pickup_datetime, trip_distance FROM green_tripdata WHERE trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime LIMIT 1
"""

TOP_PICKUP_ZONE_ON_DAY_SQL = """
SELECT DATE '2024-11-18' AS date, z.zone AS pickup_zone, CAST(sum(g.trip_distance) AS DOUBLE) AS total_amount
FROM green_tripdata g LEFT JOIN taxi_zones z ON g.PULocationID = z.locationid
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2024-11-18'
GROUP BY z.zone ORDER BY total_amount DESC NULLS LAST, pickup_zone NULLS LAST LIMIT 1
"""

LARGEST_TIP_DROPOFF_ZONE_SQL = """
SELECT g.lpep_pickup_datetime AS pickup_dt, d.zone AS do_zone_name, max(g.tip_amount) AS tip_amount
FROM green_tripdata g
JOIN taxi_zones p ON g.PULocationID = p.locationid
LEFT JOIN taxi_zones d ON g.DOLocationID = d.locationid
WHERE p.zone = (SELECT zone FROM taxi_zones WHERE locationid = 75)
  AND g.lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2024-12-01'
GROUP BY 1, 2 ORDER BY tip_amount DESC NULLS LAST, pickup_dt, do_zone_name NULLS LAST LIMIT 1
"""

TABLE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM yellow_tripdata"

ZERO_FARE_COUNT_SQL = "SELECT count(*) AS cnt FROM yellow_tripdata WHERE fare_amount = 0"

TRIPS_ON_DAY_SQL = """
SELECT count(*) AS cnt FROM yellow_tripdata WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-11-15'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0) AS trip_hours_max
FROM yellow_tripdata
"""

LEAST_FREQUENT_ZONES_SQL = """
SELECT z.zone, count(*) AS trip_count FROM yellow_tripdata y JOIN taxi_zones z ON y.PULocationID = z.locationid
GROUP BY z.zone ORDER BY trip_count, z.zone NULLS LAST
"""

ROWS_BY_FILE_YEAR_SQL = """
SELECT 'yellow' AS taxi_type, count(*) FILTER (WHERE split_part(split_part(source_file, '_', 3), '-', 1) = '2024')
       AS row_count FROM yellow_tripdata
UNION ALL
SELECT 'green', count(*) FILTER (WHERE split_part(split_part(source_file, '_', 3), '-', 1) = '2024')
FROM green_tripdata
"""

ROWS_BY_FILE_MONTH_SQL = """
SELECT count(*) AS row_count FROM yellow_tripdata
WHERE split_part(split_part(source_file, '_', 3), '.', 1) = '2024-03'
"""

LOAD_AUDIT_SQL = """
SELECT 'yellow' AS taxi_type, source_file, count(*) AS row_count FROM yellow_tripdata GROUP BY source_file
UNION ALL SELECT 'green', source_file, count(*) FROM green_tripdata GROUP BY source_file
UNION ALL SELECT 'fhv', source_file, count(*) FROM fhv_tripdata GROUP BY source_file
"""


def _late(table: str, taxi: str, pickup: str) -> str:
    return f"""
SELECT '{taxi}' AS taxi_type, source_file, count(*) AS rows,
       count(*) FILTER (WHERE strftime({pickup}, '%Y-%m') < regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1))
         AS earlier_rows,
       count(*) FILTER (WHERE strftime({pickup}, '%Y-%m') > regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1))
         AS later_rows
FROM {table} GROUP BY source_file"""


LATE_ARRIVALS_BY_FILE_SQL = " UNION ALL ".join([
    _late("yellow_tripdata", "yellow", "tpep_pickup_datetime"),
    _late("green_tripdata", "green", "lpep_pickup_datetime"),
    _late("fhv_tripdata", "fhv", "pickup_datetime")])


def _fresh(table: str, pickup: str) -> str:
    return f"""
SELECT '{table}' AS source, max({pickup}) AS max_loaded_at,
       date_diff('microsecond', max({pickup}), TIMESTAMP '2025-01-03 00:00:00') / 3600000000.0 AS age_hours
FROM {table}"""


SOURCE_FRESHNESS_SQL = f"""
SELECT source, max_loaded_at, age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM ({_fresh('yellow_tripdata', 'tpep_pickup_datetime')} UNION ALL
      {_fresh('green_tripdata', 'lpep_pickup_datetime')} UNION ALL
      {_fresh('fhv_tripdata', 'pickup_datetime')})
"""
