-- Hours of each UTC day in which a sensor stored any row, and any finite numeric value.
WITH h AS (
  SELECT entity_id, date, hour(timezone('UTC', "timestamp")) AS hour, count(*) AS n,
         bool_or(coalesce(regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          AND isfinite(TRY_CAST(trim(value) AS DOUBLE)), false)) AS usable
  FROM bronze_points WHERE entity_id IS NOT NULL
  GROUP BY ALL
)
SELECT entity_id, date, sum(n) AS rows, CAST(count(*) AS INTEGER) AS hours_with_rows,
       CAST(count(*) FILTER (WHERE usable) AS INTEGER) AS hours_with_values,
       count(*) FILTER (WHERE usable) / 24.0 AS coverage
FROM h GROUP BY entity_id, date
