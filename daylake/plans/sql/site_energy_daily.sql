-- Daily energy use per site; a meter belongs to the site its rows name most often.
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
, daily AS (
SELECT entity_id, date, count(*) AS readings,
       coalesce(sum(CASE WHEN pv IS NULL THEN NULL WHEN v < pv THEN v ELSE v - pv END), 0.0) AS consumption,
       count(*) FILTER (WHERE v < pv) AS resets
FROM s GROUP BY ALL
), sites AS (
  SELECT entity_id, tag_site AS site FROM bronze_points
  WHERE entity_id IS NOT NULL AND tag_site IS NOT NULL GROUP BY entity_id, tag_site
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY count(*) DESC, tag_site) = 1
), per_site AS (
  SELECT site, date, count(*) AS meters, sum(consumption) AS consumption
  FROM daily LEFT JOIN sites USING (entity_id) GROUP BY ALL
)
SELECT *, CASE WHEN sum(consumption) OVER (PARTITION BY date) <> 0
               THEN consumption / sum(consumption) OVER (PARTITION BY date) END AS share
FROM per_site
