-- Daily energy use per meter from cumulative counters; a drop counts as a reset.
WITH r AS (
  SELECT DISTINCT entity_id, device_class_str, timezone('UTC', "timestamp") AS ts,
         TRY_CAST(trim(value) AS DOUBLE) AS v, CAST(timezone('UTC', "timestamp") AS DATE) AS date
  FROM bronze_points
  WHERE entity_id IS NOT NULL AND device_class_str IN ('energy')
    AND regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
)
, s AS (
  SELECT entity_id, date, v, lag(v) OVER (PARTITION BY entity_id ORDER BY ts, v) AS pv FROM r
)
SELECT entity_id, date, count(*) AS readings,
       coalesce(sum(CASE WHEN pv IS NULL THEN NULL WHEN v < pv THEN v ELSE v - pv END), 0.0) AS consumption,
       count(*) FILTER (WHERE v < pv) AS resets
FROM s GROUP BY ALL
