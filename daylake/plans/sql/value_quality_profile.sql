-- Counts of each value class per (device class, measurement) over stored readings.
SELECT device_class_str, measurement,
       count(*) AS rows,
       count(*) FILTER (WHERE regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS numeric,
       count(*) FILTER (WHERE regexp_full_match(lower(trim(value)), '[+-]?(nan|infinity)')) AS special,
       count(*) FILTER (WHERE value IN ('unavailable', 'unknown')) AS sentinel,
       count(*) FILTER (WHERE trim(value) = '' ) AS empty,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL
                          AND NOT regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          AND NOT regexp_full_match(lower(trim(value)), '[+-]?(nan|infinity)')
                          AND value NOT IN ('unavailable', 'unknown')
                          AND trim(value) <> '') AS other
FROM bronze_points
GROUP BY device_class_str, measurement
