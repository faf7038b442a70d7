-- Sensor dimension: usual class, latest display name, first and last seen, row count.
WITH base AS (
  SELECT entity_id, min(timezone('UTC', "timestamp")) AS first_seen,
         max(timezone('UTC', "timestamp")) AS last_seen, count(*) AS rows
  FROM bronze_points WHERE entity_id IS NOT NULL GROUP BY entity_id
), cls AS (
  SELECT entity_id, c AS device_class FROM (
    SELECT entity_id, c, row_number() OVER (PARTITION BY entity_id ORDER BY n DESC, c) AS rn
    FROM (SELECT entity_id, lower(trim(device_class_str)) AS c, count(*) AS n
          FROM bronze_points WHERE entity_id IS NOT NULL AND device_class_str IS NOT NULL GROUP BY ALL))
  WHERE rn = 1
), nm AS (
  SELECT entity_id, n AS friendly_name FROM (
    SELECT entity_id, trim(friendly_name_str) AS n,
           row_number() OVER (PARTITION BY entity_id ORDER BY "timestamp" DESC, trim(friendly_name_str)) AS rn
    FROM bronze_points
    WHERE entity_id IS NOT NULL AND friendly_name_str IS NOT NULL AND trim(friendly_name_str) <> '')
  WHERE rn = 1
)
SELECT base.entity_id, cls.device_class, nm.friendly_name, first_seen, last_seen, rows
FROM base LEFT JOIN cls USING (entity_id) LEFT JOIN nm USING (entity_id)
