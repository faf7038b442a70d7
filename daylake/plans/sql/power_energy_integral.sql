-- Daily watt-hours per power sensor by the trapezoid rule over same-day steps of at most an hour.
WITH r AS (
  SELECT DISTINCT entity_id, device_class_str, timezone('UTC', "timestamp") AS ts,
         TRY_CAST(trim(value) AS DOUBLE) AS v, CAST(timezone('UTC', "timestamp") AS DATE) AS date
  FROM bronze_points
  WHERE entity_id IS NOT NULL AND device_class_str IN ('power')
    AND regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
)
, s AS (
  SELECT entity_id, date, ts, v,
         lag(ts) OVER (PARTITION BY entity_id ORDER BY ts, v) AS pts,
         lag(v) OVER (PARTITION BY entity_id ORDER BY ts, v) AS pv
  FROM r
), a AS (
  SELECT *, (epoch_us(ts) - epoch_us(pts)) / 3600e6 AS h,
         pts IS NOT NULL AND CAST(pts AS DATE) = date AND (epoch_us(ts) - epoch_us(pts)) <= 3600000000::BIGINT AS adds
  FROM s
)
SELECT entity_id, date, count(*) AS readings,
       coalesce(sum(CASE WHEN adds THEN h * (v + pv) / 2 END), 0.0) AS energy_wh,
       coalesce(sum(CASE WHEN adds THEN h END), 0.0) AS covered_hours
FROM a GROUP BY ALL
