-- Mean power per UTC hour of day per sensor.
WITH r AS (
  SELECT DISTINCT entity_id, device_class_str, timezone('UTC', "timestamp") AS ts,
         TRY_CAST(trim(value) AS DOUBLE) AS v, CAST(timezone('UTC', "timestamp") AS DATE) AS date
  FROM bronze_points
  WHERE entity_id IS NOT NULL AND device_class_str IN ('power')
    AND regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
)
SELECT entity_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings,
       CAST(count(DISTINCT date) AS INTEGER) AS days, avg(v) AS avg_value
FROM r GROUP BY ALL
