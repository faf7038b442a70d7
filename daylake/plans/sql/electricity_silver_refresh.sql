-- Electrical readings of merged bronze on the days that landed responses touch, value as a double.
WITH resp AS (
  SELECT request_id, any_value(fetched_at) AS fetched_at, any_value(lookback) AS lookback, any_value(payload) AS payload
  FROM series_responses GROUP BY request_id
), ser AS (
  SELECT request_id, fetched_at, lookback, CAST(sp AS INTEGER) AS series_pos, json_extract(payload, '$.series[' || sp || ']') AS s
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.series') AS BIGINT))) AS sp
        FROM resp WHERE json_valid(payload) AND json_type(payload, '$.series') = 'ARRAY')
), pts AS (
  SELECT request_id, fetched_at, lookback, series_pos, s, CAST(rp AS INTEGER) AS row_pos, json_extract(s, '$.values[' || rp || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(s, '$.values') AS BIGINT))) AS rp
        FROM ser WHERE json_type(s, '$.values') = 'ARRAY')
), cells AS (
  SELECT request_id, series_pos, row_pos, CAST(ci AS INTEGER) AS ci,
         json_extract_string(s, '$.columns[' || ci || ']') AS field,
         CASE json_type(r, '$[' || ci || ']') WHEN 'VARCHAR' THEN json_extract_string(r, '$[' || ci || ']')
      WHEN 'NULL' THEN NULL ELSE json_extract(r, '$[' || ci || ']')::VARCHAR END AS value
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(s, '$.columns'), 0) AS BIGINT))) AS ci
        FROM pts WHERE json_type(s, '$.columns') = 'ARRAY')
), overrides AS (
  SELECT request_id, series_pos, row_pos, 'measurement' AS field, CASE json_type(s, '$.name') WHEN 'VARCHAR' THEN json_extract_string(s, '$.name')
      WHEN 'NULL' THEN NULL ELSE json_extract(s, '$.name')::VARCHAR END AS value
  FROM pts WHERE CASE json_type(s, '$.name') WHEN 'VARCHAR' THEN json_extract_string(s, '$.name')
      WHEN 'NULL' THEN NULL ELSE json_extract(s, '$.name')::VARCHAR END IS NOT NULL
  UNION ALL
  SELECT request_id, series_pos, row_pos, 'tag_' || k AS field, CASE json_type(s, '$.tags."' || k || '"') WHEN 'VARCHAR' THEN json_extract_string(s, '$.tags."' || k || '"')
      WHEN 'NULL' THEN NULL ELSE json_extract(s, '$.tags."' || k || '"')::VARCHAR END AS value
  FROM (SELECT *, unnest(json_keys(s, '$.tags')) AS k FROM pts WHERE json_type(s, '$.tags') = 'OBJECT')
), long AS (
  SELECT request_id, series_pos, row_pos, field, value FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, series_pos, row_pos, field ORDER BY ci DESC) AS rn FROM cells) c
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM overrides o WHERE o.request_id = c.request_id AND o.series_pos = c.series_pos
                                 AND o.row_pos = c.row_pos AND o.field = c.field)
  UNION ALL
  SELECT request_id, series_pos, row_pos, field, value FROM overrides
), names AS (
  SELECT request_id, bool_or(f = '_time') AS has_t, bool_or(f = 'timestamp') AS has_ts, bool_or(f = 'time') AS has_time
  FROM (SELECT request_id, json_extract_string(s, '$.columns[' || ci || ']') AS f
        FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(s, '$.columns'), 0) AS BIGINT))) AS ci FROM ser
              WHERE json_type(s, '$.columns') = 'ARRAY'))
  GROUP BY request_id
), counts AS (
  SELECT r.request_id, r.fetched_at, CAST(coalesce(sc.n, 0) AS INTEGER) AS series, CAST(coalesce(pc.n, 0) AS INTEGER) AS points
  FROM resp r
  LEFT JOIN (SELECT request_id, count(*) AS n FROM ser GROUP BY request_id) sc USING (request_id)
  LEFT JOIN (SELECT request_id, count(*) AS n FROM pts GROUP BY request_id) pc USING (request_id)
), choice AS (
  SELECT c.*, coalesce(n.has_t, false) AS has_t, coalesce(n.has_ts, false) AS has_ts, coalesce(n.has_time, false) AS has_time,
         c.points > 0 AND ((coalesce(n.has_t, false) AND coalesce(n.has_ts, false))
                           OR NOT (coalesce(n.has_t, false) OR coalesce(n.has_ts, false) OR coalesce(n.has_time, false))) AS rejected
  FROM counts c LEFT JOIN names n USING (request_id)
), chosen AS (
  SELECT *, CASE WHEN rejected OR points = 0 THEN NULL WHEN has_t THEN '_time' WHEN has_ts THEN 'timestamp' ELSE 'time' END AS time_field
  FROM choice
), point_time AS (
  SELECT p.request_id, p.series_pos, p.row_pos, ch.time_field, l.value AS time_text
  FROM pts p JOIN chosen ch USING (request_id)
  LEFT JOIN long l ON l.request_id = p.request_id AND l.series_pos = p.series_pos AND l.row_pos = p.row_pos
                  AND l.field = ch.time_field
  WHERE NOT ch.rejected
), wide AS (
  SELECT request_id, series_pos, row_pos, max(value) FILTER (WHERE field = 'device_class_str') AS device_class_str,
         max(value) FILTER (WHERE field = 'domain') AS domain,
         max(value) FILTER (WHERE field = 'entity_id') AS entity_id,
         max(value) FILTER (WHERE field = 'friendly_name') AS friendly_name,
         max(value) FILTER (WHERE field = 'friendly_name_str') AS friendly_name_str,
         max(value) FILTER (WHERE field = 'latitude') AS latitude,
         max(value) FILTER (WHERE field = 'longitude') AS longitude,
         max(value) FILTER (WHERE field = 'measurement') AS measurement,
         max(value) FILTER (WHERE field = 'state_class_str') AS state_class_str,
         max(value) FILTER (WHERE field = 'tag_site') AS tag_site,
         max(value) FILTER (WHERE field = 'unit_of_measurement_str') AS unit_of_measurement_str,
         max(value) FILTER (WHERE field = 'value') AS value
  FROM long GROUP BY request_id, series_pos, row_pos
), parsed AS (
  SELECT *, CASE WHEN regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
                 THEN timezone('UTC', TRY_CAST(regexp_replace(time_text, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) END AS ts
  FROM point_time
), landed AS (
SELECT r.fetched_at, w.request_id, w.series_pos, w.row_pos, w.device_class_str,
       w.domain,
       w.entity_id,
       w.friendly_name,
       w.friendly_name_str,
       w.latitude,
       w.longitude,
       w.measurement,
       w.state_class_str,
       w.tag_site,
       p.ts AS "timestamp",
       w.unit_of_measurement_str,
       w.value,
       CAST(p.ts AS DATE) AS date
FROM parsed p LEFT JOIN wide w USING (request_id, series_pos, row_pos) JOIN resp r USING (request_id) WHERE p.ts IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY measurement, entity_id, "timestamp", CASE WHEN entity_id IS NULL THEN row(device_class_str, domain, entity_id, friendly_name, friendly_name_str, latitude, longitude, measurement, state_class_str, tag_site, "timestamp", unit_of_measurement_str, value, date) END
    ORDER BY fetched_at DESC, request_id DESC, series_pos DESC, row_pos DESC) AS rn
  FROM landed
), latest AS (
  SELECT device_class_str, domain, entity_id, friendly_name, friendly_name_str, latitude, longitude, measurement, state_class_str, tag_site, "timestamp", unit_of_measurement_str, value, date FROM ranked WHERE rn = 1
), stored AS (
  SELECT device_class_str, domain, entity_id, friendly_name, friendly_name_str, latitude, longitude, measurement, state_class_str, tag_site, timezone('UTC', "timestamp") AS "timestamp", unit_of_measurement_str, value, date FROM bronze_points
), merged AS (
  SELECT device_class_str, domain, entity_id, friendly_name, friendly_name_str, latitude, longitude, measurement, state_class_str, tag_site, "timestamp", unit_of_measurement_str, value, date FROM latest
  UNION ALL
  SELECT device_class_str, domain, entity_id, friendly_name, friendly_name_str, latitude, longitude, measurement, state_class_str, tag_site, "timestamp", unit_of_measurement_str, value, date FROM stored s
  WHERE NOT EXISTS (
    SELECT 1 FROM latest l
    WHERE l."timestamp" = s."timestamp" AND l.measurement IS NOT DISTINCT FROM s.measurement AND l.entity_id IS NOT DISTINCT FROM s.entity_id
      AND (s.entity_id IS NOT NULL OR (l.device_class_str IS NOT DISTINCT FROM s.device_class_str AND l.domain IS NOT DISTINCT FROM s.domain AND l.entity_id IS NOT DISTINCT FROM s.entity_id AND l.friendly_name IS NOT DISTINCT FROM s.friendly_name AND l.friendly_name_str IS NOT DISTINCT FROM s.friendly_name_str AND l.latitude IS NOT DISTINCT FROM s.latitude AND l.longitude IS NOT DISTINCT FROM s.longitude AND l.measurement IS NOT DISTINCT FROM s.measurement AND l.state_class_str IS NOT DISTINCT FROM s.state_class_str AND l.tag_site IS NOT DISTINCT FROM s.tag_site AND l."timestamp" IS NOT DISTINCT FROM s."timestamp" AND l.unit_of_measurement_str IS NOT DISTINCT FROM s.unit_of_measurement_str AND l.value IS NOT DISTINCT FROM s.value AND l.date IS NOT DISTINCT FROM s.date)))
)
SELECT "timestamp", device_class_str, domain, entity_id, friendly_name_str, friendly_name, state_class_str,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value) AS DOUBLE)
            WHEN regexp_full_match(lower(trim(value)), '[+-]?nan') THEN 'nan'::DOUBLE
            WHEN lower(trim(value)) = '-infinity' THEN '-inf'::DOUBLE
            WHEN regexp_full_match(lower(trim(value)), '[+]?infinity') THEN 'inf'::DOUBLE END AS value,
       measurement, latitude, longitude, date
FROM merged
WHERE date IN (SELECT date FROM landed) AND device_class_str IN ('voltage', 'power', 'energy', 'current')
