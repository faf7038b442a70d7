-- The five sensors with most stored rows per day.
SELECT date, rank, entity_id, rows FROM (
  SELECT date, entity_id, count(*) AS rows,
         CAST(row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, entity_id) AS INTEGER) AS rank
  FROM bronze_points WHERE entity_id IS NOT NULL GROUP BY date, entity_id)
WHERE rank <= 5
