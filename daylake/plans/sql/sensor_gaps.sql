-- Consecutive distinct reading instants of a sensor more than six hours apart.
WITH t AS (
  SELECT DISTINCT entity_id, timezone('UTC', "timestamp") AS ts FROM bronze_points WHERE entity_id IS NOT NULL
), s AS (
  SELECT entity_id, ts, lag(ts) OVER (PARTITION BY entity_id ORDER BY ts) AS prev FROM t
)
SELECT entity_id, prev AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM s
WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 21600000000::BIGINT
