-- Rows per day and per stored value layout.
SELECT date, count(*) AS rows, count(*) FILTER (WHERE layout = 'text') AS text_rows,
       count(*) FILTER (WHERE layout = 'double') AS double_rows
FROM (SELECT date, 'text' AS layout FROM bronze_points UNION ALL SELECT date, 'double' FROM legacy_points)
GROUP BY date
