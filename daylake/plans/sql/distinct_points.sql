-- Each distinct stored reading row once.
SELECT DISTINCT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM bronze_points
