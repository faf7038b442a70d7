-- Latest stored value per sensor: greatest instant, then greatest value text, null lowest.
SELECT entity_id, ts AS "timestamp", value
FROM (
  SELECT entity_id, timezone('UTC', "timestamp") AS ts, value,
         row_number() OVER (PARTITION BY entity_id
                            ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn
  FROM bronze_points WHERE entity_id IS NOT NULL
)
WHERE rn = 1
