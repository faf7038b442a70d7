-- Sensor instants held by more than one stored row.
WITH r AS (
  SELECT entity_id, "timestamp", count(*) AS n, value
  FROM bronze_points
  GROUP BY ALL
), rows_ AS (
  SELECT entity_id, "timestamp", count(*) AS rows FROM bronze_points GROUP BY ALL HAVING count(*) > 1
), d AS (
  SELECT entity_id, "timestamp", count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM bronze_points) GROUP BY ALL
), v AS (
  SELECT entity_id, "timestamp", count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
  FROM bronze_points GROUP BY ALL
)
SELECT rows_.entity_id, timezone('UTC', rows_."timestamp") AS "timestamp", rows_.rows, d.distinct_rows, v.distinct_values
FROM rows_
JOIN d ON d.entity_id IS NOT DISTINCT FROM rows_.entity_id AND d."timestamp" = rows_."timestamp"
JOIN v ON v.entity_id IS NOT DISTINCT FROM rows_.entity_id AND v."timestamp" = rows_."timestamp"
