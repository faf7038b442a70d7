-- Electrical readings of the week 2024-01-08..2024-01-14 (the week before 2024-01-17), value as a double.
SELECT timezone('UTC', "timestamp") AS "timestamp", device_class_str, domain, entity_id, friendly_name_str, friendly_name,
       state_class_str, CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE)
            WHEN regexp_full_match(lower(trim(value)), '[+-]?nan') THEN 'nan'::DOUBLE
            WHEN lower(trim(value)) = '-infinity' THEN '-inf'::DOUBLE
            WHEN regexp_full_match(lower(trim(value)), '[+]?infinity') THEN 'inf'::DOUBLE END AS value,
       measurement, latitude, longitude, date
FROM bronze_points
WHERE date BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'
  AND device_class_str IN ('voltage', 'power', 'energy', 'current')
