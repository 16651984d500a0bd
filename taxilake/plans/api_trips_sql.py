"""Single-node SQL statements of the paged-endpoint ingest (test oracles)."""

_FIELDS = """page, r->>'vendor_name' AS vendor_name,
       strptime(r->>'trip_pickup_date_time', '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
       strptime(r->>'trip_dropoff_date_time', '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
       CAST(r->>'passenger_count' AS BIGINT) AS passenger_count, CAST(r->>'trip_distance' AS DOUBLE) AS trip_distance,
       r->>'payment_type' AS payment_type, CAST(r->>'fare_amt' AS DOUBLE) AS fare_amt,
       CAST(r->>'surcharge' AS DOUBLE) AS surcharge, CAST(r->>'mta_tax' AS DOUBLE) AS mta_tax,
       CAST(r->>'tip_amt' AS DOUBLE) AS tip_amt, CAST(r->>'tolls_amt' AS DOUBLE) AS tolls_amt,
       CAST(r->>'total_amt' AS DOUBLE) AS total_amt, CAST(r->>'store_and_forward' AS BIGINT) AS store_and_forward"""

INGEST_PAGED_API_SQL = f"""
WITH present AS (SELECT page, body FROM api_pages WHERE page >= 1),
stops AS (
  SELECT page FROM present WHERE json_array_length(body) = 0
  UNION ALL SELECT page + 1 FROM present WHERE page + 1 NOT IN (SELECT page FROM present)
  UNION ALL SELECT 1 WHERE 1 NOT IN (SELECT page FROM present)),
kept AS (SELECT * FROM present WHERE page < (SELECT min(page) FROM stops)),
recs AS (SELECT page, unnest(CAST(json(body) AS JSON[])) AS r FROM kept)
SELECT {_FIELDS}
FROM recs
"""

API_DATASET_TIME_RANGE_SQL = f"""
SELECT min(trip_pickup_date_time) AS start_time, max(trip_dropoff_date_time) AS end_time
FROM ({INGEST_PAGED_API_SQL})
"""

API_CREDIT_CARD_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE payment_type = 'Credit') / count(*) AS credit_share FROM ({INGEST_PAGED_API_SQL})
"""

API_TOTAL_TIPS_SQL = f"SELECT sum(tip_amt) AS total_tips FROM ({INGEST_PAGED_API_SQL})"

REFRESH_API_TRIPS_SQL = f"""
WITH present AS (SELECT DISTINCT run, page, body FROM api_page_runs WHERE page >= 1),
stops AS (
  SELECT run, page FROM present WHERE json_array_length(body) = 0
  UNION ALL SELECT run, page + 1 FROM present WHERE (run, page + 1) NOT IN (SELECT (run, page) FROM present)
  UNION ALL SELECT run, 1 FROM api_page_runs WHERE (run, 1) NOT IN (SELECT (run, page) FROM present)),
reached AS (SELECT p.* FROM present p JOIN (SELECT run, min(page) AS stop FROM stops GROUP BY run) USING (run) WHERE page < stop),
kept AS (SELECT * FROM reached QUALIFY run = max(run) OVER (PARTITION BY page)),
recs AS (SELECT run, page, unnest(CAST(json(body) AS JSON[])) AS r FROM kept)
SELECT run, {_FIELDS}
FROM recs
"""
