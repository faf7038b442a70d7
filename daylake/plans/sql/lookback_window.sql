-- Stored readings strictly newer than 2024-03-31T07:00Z (five hours before 12:00Z).
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
FROM bronze_points
WHERE timezone('UTC', "timestamp") > TIMESTAMP '2024-03-31 07:00:00'
