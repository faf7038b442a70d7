-- Stored candles after the batch replaced the (pair, day) partitions it touches.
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
  SELECT request_id, pair, CAST(pos AS INTEGER) AS position, json_extract(payload, '$.Data.Data[' || pos || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.Data.Data') AS BIGINT))) AS pos FROM st WHERE status = 'ok')
), typed AS (
  SELECT request_id, pair, position,
    CASE json_type(r, '$.time')
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract(r, '$.time')::VARCHAR AS BIGINT)
      WHEN 'BIGINT' THEN TRY_CAST(json_extract(r, '$.time')::VARCHAR AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(json_extract(r, '$.time')::DOUBLE) AS BIGINT)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(r, '$.time')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(r, '$.time')) AS BIGINT) END
    END AS time,
    CASE json_type(r, '$.close')
      WHEN 'UBIGINT' THEN json_extract(r, '$.close')::DOUBLE
      WHEN 'BIGINT' THEN json_extract(r, '$.close')::DOUBLE
      WHEN 'DOUBLE' THEN json_extract(r, '$.close')::DOUBLE
      WHEN 'VARCHAR' THEN CASE
        WHEN regexp_full_match(trim(json_extract_string(r, '$.close')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(r, '$.close')) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.close'))), '[+-]?nan') THEN 'nan'::DOUBLE
        WHEN lower(trim(json_extract_string(r, '$.close'))) = '-infinity' THEN '-inf'::DOUBLE
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.close'))), '[+]?infinity') THEN 'inf'::DOUBLE END
    END AS close,
    CASE json_type(r, '$.high')
      WHEN 'UBIGINT' THEN json_extract(r, '$.high')::DOUBLE
      WHEN 'BIGINT' THEN json_extract(r, '$.high')::DOUBLE
      WHEN 'DOUBLE' THEN json_extract(r, '$.high')::DOUBLE
      WHEN 'VARCHAR' THEN CASE
        WHEN regexp_full_match(trim(json_extract_string(r, '$.high')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(r, '$.high')) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.high'))), '[+-]?nan') THEN 'nan'::DOUBLE
        WHEN lower(trim(json_extract_string(r, '$.high'))) = '-infinity' THEN '-inf'::DOUBLE
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.high'))), '[+]?infinity') THEN 'inf'::DOUBLE END
    END AS high,
    CASE json_type(r, '$.low')
      WHEN 'UBIGINT' THEN json_extract(r, '$.low')::DOUBLE
      WHEN 'BIGINT' THEN json_extract(r, '$.low')::DOUBLE
      WHEN 'DOUBLE' THEN json_extract(r, '$.low')::DOUBLE
      WHEN 'VARCHAR' THEN CASE
        WHEN regexp_full_match(trim(json_extract_string(r, '$.low')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(r, '$.low')) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.low'))), '[+-]?nan') THEN 'nan'::DOUBLE
        WHEN lower(trim(json_extract_string(r, '$.low'))) = '-infinity' THEN '-inf'::DOUBLE
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.low'))), '[+]?infinity') THEN 'inf'::DOUBLE END
    END AS low,
    CASE json_type(r, '$.open')
      WHEN 'UBIGINT' THEN json_extract(r, '$.open')::DOUBLE
      WHEN 'BIGINT' THEN json_extract(r, '$.open')::DOUBLE
      WHEN 'DOUBLE' THEN json_extract(r, '$.open')::DOUBLE
      WHEN 'VARCHAR' THEN CASE
        WHEN regexp_full_match(trim(json_extract_string(r, '$.open')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(r, '$.open')) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.open'))), '[+-]?nan') THEN 'nan'::DOUBLE
        WHEN lower(trim(json_extract_string(r, '$.open'))) = '-infinity' THEN '-inf'::DOUBLE
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.open'))), '[+]?infinity') THEN 'inf'::DOUBLE END
    END AS open,
    CASE json_type(r, '$.volumefrom')
      WHEN 'UBIGINT' THEN json_extract(r, '$.volumefrom')::DOUBLE
      WHEN 'BIGINT' THEN json_extract(r, '$.volumefrom')::DOUBLE
      WHEN 'DOUBLE' THEN json_extract(r, '$.volumefrom')::DOUBLE
      WHEN 'VARCHAR' THEN CASE
        WHEN regexp_full_match(trim(json_extract_string(r, '$.volumefrom')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(r, '$.volumefrom')) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.volumefrom'))), '[+-]?nan') THEN 'nan'::DOUBLE
        WHEN lower(trim(json_extract_string(r, '$.volumefrom'))) = '-infinity' THEN '-inf'::DOUBLE
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.volumefrom'))), '[+]?infinity') THEN 'inf'::DOUBLE END
    END AS volumefrom,
    CASE json_type(r, '$.volumeto')
      WHEN 'UBIGINT' THEN json_extract(r, '$.volumeto')::DOUBLE
      WHEN 'BIGINT' THEN json_extract(r, '$.volumeto')::DOUBLE
      WHEN 'DOUBLE' THEN json_extract(r, '$.volumeto')::DOUBLE
      WHEN 'VARCHAR' THEN CASE
        WHEN regexp_full_match(trim(json_extract_string(r, '$.volumeto')), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(r, '$.volumeto')) AS DOUBLE)
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.volumeto'))), '[+-]?nan') THEN 'nan'::DOUBLE
        WHEN lower(trim(json_extract_string(r, '$.volumeto'))) = '-infinity' THEN '-inf'::DOUBLE
        WHEN regexp_full_match(lower(trim(json_extract_string(r, '$.volumeto'))), '[+]?infinity') THEN 'inf'::DOUBLE END
    END AS volumeto,
    CASE json_type(r, '$.conversionType') WHEN 'VARCHAR' THEN json_extract_string(r, '$.conversionType')
      WHEN 'NULL' THEN NULL ELSE json_extract(r, '$.conversionType')::VARCHAR END AS conversionType,
    CASE json_type(r, '$.conversionSymbol') WHEN 'VARCHAR' THEN json_extract_string(r, '$.conversionSymbol')
      WHEN 'NULL' THEN NULL ELSE json_extract(r, '$.conversionSymbol')::VARCHAR END AS conversionSymbol
  FROM rec
), records AS (
  SELECT *, CASE WHEN time BETWEEN -62135596800 AND 253402300799
                 THEN CAST(make_timestamp(time * 1000000) AS DATE) END AS fecha
  FROM typed
)
SELECT time, close, high, low, open, volumefrom, volumeto, conversionType, conversionSymbol, pair, fecha
FROM records WHERE fecha IS NOT NULL
UNION ALL
SELECT time, close, high, low, open, volumefrom, volumeto, conversionType, conversionSymbol, pair, fecha
FROM candle_history h
WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.fecha IS NOT NULL AND r.pair = h.pair AND r.fecha = h.fecha)
