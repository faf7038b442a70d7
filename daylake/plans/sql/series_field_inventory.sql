-- Field names of landed points with how many points hold and fill each.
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
)
SELECT field, count(*) AS points, count(value) AS non_null FROM long GROUP BY field
