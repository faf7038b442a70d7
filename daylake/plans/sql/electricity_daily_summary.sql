-- Count, min, max and mean of electrical readings per sensor, class and UTC day.
WITH r AS (
  SELECT DISTINCT entity_id, device_class_str, timezone('UTC', "timestamp") AS ts,
         TRY_CAST(trim(value) AS DOUBLE) AS v, CAST(timezone('UTC', "timestamp") AS DATE) AS date
  FROM bronze_points
  WHERE entity_id IS NOT NULL AND device_class_str IN ('voltage', 'power', 'energy', 'current')
    AND regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
)
SELECT entity_id, device_class_str, date, count(*) AS readings, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM r GROUP BY ALL
