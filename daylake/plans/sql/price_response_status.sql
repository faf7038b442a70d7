-- Each landed price response once, with its status, error message and record count.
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
)
SELECT request_id, pair, fetched_at, status,
       CASE WHEN status = 'error' AND json_type(payload, '$.Message') = 'VARCHAR' THEN json_extract_string(payload, '$.Message') END AS message,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(payload, '$.Data.Data') ELSE 0 END AS INTEGER) AS records
FROM st
