-- Text and double bronze layouts read as one table with a numeric value.
SELECT timezone('UTC', "timestamp") AS "timestamp", device_class_str, domain, entity_id, friendly_name_str, friendly_name,
         state_class_str, CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE)
            WHEN regexp_full_match(lower(trim(value)), '[+-]?nan') THEN 'nan'::DOUBLE
            WHEN lower(trim(value)) = '-infinity' THEN '-inf'::DOUBLE
            WHEN regexp_full_match(lower(trim(value)), '[+]?infinity') THEN 'inf'::DOUBLE END AS value,
         measurement, latitude, longitude, date
  FROM bronze_points
  UNION ALL
  SELECT timezone('UTC', "timestamp"), device_class_str, domain, entity_id, friendly_name_str, friendly_name,
         state_class_str, value, measurement, NULL, NULL, date
  FROM legacy_points
