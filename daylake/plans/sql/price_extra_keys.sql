-- Record keys outside the candle fields, with record and response counts.
WITH resp AS (
  SELECT request_id, any_value(pair) AS pair, any_value(fetched_at) AS fetched_at, any_value(payload) AS payload
  FROM price_responses GROUP BY request_id
), st AS (
  SELECT *, CASE
      WHEN NOT json_valid(payload) THEN 'format_error'
      WHEN json_type(payload) <> 'OBJECT' THEN 'format_error'
      WHEN json_type(payload, '$.Response') = 'VARCHAR' AND json_extract_string(payload, '$.Response') = 'Error' THEN 'error'
      WHEN json_type(payload, '$.Data') = 'OBJECT' AND json_type(payload, '$.Data.Data') IS NOT NULL
           AND json_type(payload, '$.Data.Data') <> 'ARRAY' THEN 'format_error'
      WHEN json_type(payload, '$.Data.Data') = 'ARRAY' AND json_array_length(payload, '$.Data.Data') > 0 THEN 'ok'
      ELSE 'empty' END AS status
  FROM resp
), rec AS (
  SELECT request_id, json_extract(payload, '$.Data.Data[' || pos || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.Data.Data') AS BIGINT))) AS pos FROM st WHERE status = 'ok')
), k AS (
  SELECT request_id, unnest(json_keys(r)) AS key_name FROM rec WHERE json_type(r) = 'OBJECT'
)
SELECT key_name, count(*) AS records, count(DISTINCT request_id) AS responses
FROM k
WHERE key_name NOT IN ('time', 'close', 'high', 'low', 'open', 'volumefrom', 'volumeto', 'conversionType', 'conversionSymbol')
GROUP BY key_name
