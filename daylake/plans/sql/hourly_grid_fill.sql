-- Hourly mean power per sensor on a regular grid from its first hour with readings to 2024-03-31 23:00, empty hours carried forward.
WITH r AS (
  SELECT DISTINCT entity_id, device_class_str, timezone('UTC', "timestamp") AS ts,
         TRY_CAST(trim(value) AS DOUBLE) AS v, CAST(timezone('UTC', "timestamp") AS DATE) AS date
  FROM bronze_points
  WHERE entity_id IS NOT NULL AND device_class_str IN ('power')
    AND regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
  AND timezone('UTC', "timestamp") >= TIMESTAMP '2024-01-01 00:00:00' AND timezone('UTC', "timestamp") < TIMESTAMP '2024-04-01 00:00:00'
)
, h AS (
  SELECT entity_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS readings, avg(v) AS mean
  FROM r GROUP BY ALL
), g AS (
  SELECT entity_id, unnest(generate_series(min(hour_start), TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start
  FROM h GROUP BY entity_id
)
SELECT g.entity_id, g.hour_start, coalesce(h.readings, 0) AS readings,
       coalesce(h.mean, last_value(h.mean IGNORE NULLS) OVER (PARTITION BY g.entity_id ORDER BY g.hour_start
                                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS value,
       h.readings IS NULL AS filled
FROM g LEFT JOIN h USING (entity_id, hour_start)
