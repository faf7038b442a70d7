-- Times that no default fetch covered, cut at UTC midnight, with the query that fetches them.
WITH spans AS (
  SELECT DISTINCT epoch_us(timezone('UTC', fetched_at)) AS b,
         epoch_us(timezone('UTC', fetched_at)) - CAST(regexp_extract(lookback, '^([0-9]+)', 1) AS BIGINT) *
         CASE regexp_extract(lookback, '(ms|s|m|h|d|w)$', 1) WHEN 'ms' THEN 1000 WHEN 's' THEN 1000000 WHEN 'm' THEN 60000000
              WHEN 'h' THEN 3600000000 WHEN 'd' THEN 86400000000 ELSE 604800000000 END AS a
  FROM series_responses WHERE regexp_full_match(lookback, '[0-9]+(ms|s|m|h|d|w)')
), gaps AS (
  SELECT max(b) OVER (ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS g, a AS h
  FROM spans WHERE a < b QUALIFY g < h
), pieces AS (
  SELECT greatest(g, d * 86400000000) AS lo, least(h, (d + 1) * 86400000000) AS hi
  FROM (SELECT g, h, unnest(range(g // 86400000000, (h - 1) // 86400000000 + 1)) AS d FROM gaps)
)
SELECT timezone('UTC', make_timestamp(lo)) AS slice_start, timezone('UTC', make_timestamp(hi)) AS slice_end,
       'SELECT * FROM /.*/ WHERE time > ''' || strftime(make_timestamp(lo), '%Y-%m-%dT%H:%M:%S.%fZ') || ''' AND time <= ''' ||
       strftime(make_timestamp(hi), '%Y-%m-%dT%H:%M:%S.%fZ') || '''' AS query
FROM pieces
