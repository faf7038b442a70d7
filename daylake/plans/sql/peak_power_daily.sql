-- Daily peak 15-minute mean power per sensor (earliest window on ties).
WITH r AS (
  SELECT DISTINCT entity_id, device_class_str, timezone('UTC', "timestamp") AS ts,
         TRY_CAST(trim(value) AS DOUBLE) AS v, CAST(timezone('UTC', "timestamp") AS DATE) AS date
  FROM bronze_points
  WHERE entity_id IS NOT NULL AND device_class_str IN ('power')
    AND regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
)
, win AS (
  SELECT entity_id, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, avg(v) AS avg_value FROM r GROUP BY ALL
)
SELECT entity_id, CAST(window_start AS DATE) AS date,
       arg_min(window_start, (-avg_value, window_start)) AS peak_window_start,
       max(avg_value) AS peak_avg, CAST(count(*) AS INTEGER) AS windows
FROM win GROUP BY ALL
