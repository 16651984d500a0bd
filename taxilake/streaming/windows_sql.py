"""Row-by-row SQL statements of the stream results, for checking the jobs.

Each statement orders the whole topic in one window, the definition a stream
job must reproduce batch by batch. They run on a single-node SQL engine over a
``ride_messages`` table and serve as test oracles only.
"""

# Decoded rides with the largest earlier pickup in arrival order.
_RIDES_WITH_WATERMARK = """
WITH rides AS (
  SELECT kafka_partition, msg_offset, produced_at,
         CAST(json_extract(value, '$.PULocationID') AS INTEGER) AS PULocationID,
         CAST(json_extract(value, '$.total_amount') AS DOUBLE) AS total_amount,
         CAST(json_extract(value, '$.tip_amount') AS DOUBLE) AS tip_amount,
         CAST(json_extract(value, '$.trip_distance') AS DOUBLE) AS trip_distance,
         CAST(json_extract(value, '$.lpep_pickup_datetime') AS BIGINT) AS pickup_ms
  FROM ride_messages),
marked AS (
  SELECT *, max(pickup_ms) OVER (ORDER BY produced_at, kafka_partition, msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ms
  FROM rides)
"""

TUMBLING_ZONE_REVENUE_SQL = _RIDES_WITH_WATERMARK + """
, w AS (SELECT *, (pickup_ms // 300000) * 300000 AS start_ms FROM marked)
SELECT to_timestamp(start_ms / 1000.0) AS window_start, PULocationID,
       count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM w WHERE prev_ms IS NULL OR start_ms + 300000 > prev_ms - 5000
GROUP BY ALL
"""

TUMBLING_HOURLY_TIPS_SQL = _RIDES_WITH_WATERMARK + """
, w AS (SELECT *, (pickup_ms // 3600000) * 3600000 AS start_ms FROM marked)
SELECT to_timestamp(start_ms / 1000.0) AS window_start, sum(tip_amount) AS total_tip_amount
FROM w WHERE prev_ms IS NULL OR start_ms + 3600000 > prev_ms - 5000
GROUP BY ALL
"""

LATE_RIDE_DROPS_SQL = _RIDES_WITH_WATERMARK + """
, w AS (SELECT *, (pickup_ms // 300000) * 300000 AS start_ms FROM marked)
SELECT count(*) FILTER (WHERE NOT (prev_ms IS NULL OR start_ms + 300000 > prev_ms - 5000)) AS late_rides,
       count(*) FILTER (WHERE prev_ms IS NULL OR start_ms + 300000 > prev_ms - 5000) AS on_time_rides
FROM w
"""

SESSION_BY_ZONE_SQL = _RIDES_WITH_WATERMARK + """
, ontime AS (SELECT * FROM marked WHERE prev_ms IS NULL OR pickup_ms + 300000 > prev_ms - 5000),
breaks AS (
  SELECT *, CASE WHEN pickup_ms - lag(pickup_ms) OVER (PARTITION BY PULocationID ORDER BY pickup_ms) <= 300000
                 THEN 0 ELSE 1 END AS brk
  FROM ontime),
ids AS (SELECT *, sum(brk) OVER (PARTITION BY PULocationID ORDER BY pickup_ms, brk DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM breaks)
SELECT to_timestamp(min(pickup_ms) / 1000.0) AS window_start,
       to_timestamp((max(pickup_ms) + 300000) / 1000.0) AS window_end,
       PULocationID, count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM ids GROUP BY PULocationID, sid
"""

SESSION_GLOBAL_SQL = _RIDES_WITH_WATERMARK + """
, ontime AS (SELECT * FROM marked WHERE prev_ms IS NULL OR pickup_ms + 300000 > prev_ms - 5000),
breaks AS (
  SELECT *, CASE WHEN pickup_ms - lag(pickup_ms) OVER (ORDER BY pickup_ms) <= 300000 THEN 0 ELSE 1 END AS brk
  FROM ontime),
ids AS (SELECT *, sum(brk) OVER (ORDER BY pickup_ms, brk DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM breaks),
bounds AS (SELECT sid, min(pickup_ms) AS lo, max(pickup_ms) AS hi FROM ids GROUP BY sid)
SELECT to_timestamp(lo / 1000.0) AS window_start, to_timestamp((hi + 300000) / 1000.0) AS window_end,
       PULocationID, count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM ids JOIN bounds USING (sid) GROUP BY lo, hi, PULocationID
"""

RUNNING_LONG_TRIPS_SQL = """
SELECT count(*) AS num_rides,
       count(*) FILTER (WHERE CAST(json_extract(value, '$.trip_distance') AS DOUBLE) > 5) AS num_long_rides
FROM ride_messages
"""

FORMAT_RIDE_LOG_SQL = """
WITH r AS (
  SELECT kafka_partition, msg_offset,
         CAST(json_extract(value, '$.PULocationID') AS INTEGER) AS pu,
         CAST(json_extract(value, '$.DOLocationID') AS INTEGER) AS do_,
         CAST(json_extract(value, '$.trip_distance') AS DOUBLE) AS dist,
         CAST(json_extract(value, '$.total_amount') AS DOUBLE) AS amount,
         CAST(json_extract(value, '$.lpep_pickup_datetime') AS BIGINT) AS ms
  FROM ride_messages)
SELECT kafka_partition, msg_offset,
       'Received: PU=' || coalesce(CAST(pu AS VARCHAR), 'None') || ', DO=' || coalesce(CAST(do_ AS VARCHAR), 'None')
       || ', distance=' || coalesce(CAST(dist AS VARCHAR), 'None')
       || ', amount=$' || coalesce(printf('%.2f', amount), 'None')
       || ', pickup=' || coalesce(CASE WHEN ms % 1000 = 0 THEN strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S')
                                       ELSE strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S.%f') END, 'None')
         AS line
FROM r
"""
