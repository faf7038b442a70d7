-- Rows and distinct sensors per day (exact; the query itself estimates).
SELECT date, count(*) AS rows, CAST(count(DISTINCT entity_id) AS DOUBLE) AS entities
FROM bronze_points GROUP BY date
