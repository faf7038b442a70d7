-- Sensors with no reading in the 24 hours before 2024-04-01T00:00Z.
WITH last AS (
  SELECT entity_id, max(timezone('UTC', "timestamp")) AS last_seen
  FROM bronze_points
  WHERE entity_id IS NOT NULL AND timezone('UTC', "timestamp") <= TIMESTAMP '2024-04-01 00:00:00'
  GROUP BY entity_id
)
SELECT entity_id, last_seen,
       (epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(last_seen)) / 3600e6 AS hours_silent
FROM last
WHERE last_seen < TIMESTAMP '2024-03-31 00:00:00'
