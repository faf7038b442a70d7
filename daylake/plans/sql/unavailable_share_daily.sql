-- Share of rows per sensor and day whose value is not a finite number.
SELECT entity_id, date, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(
           regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(trim(value) AS DOUBLE)), false)) AS unusable,
       unusable / count(*) AS share
FROM bronze_points
WHERE entity_id IS NOT NULL
GROUP BY entity_id, date
