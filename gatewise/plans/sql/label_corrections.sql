WITH r AS (SELECT id, Class, ingested_at,
  row_number() OVER (PARTITION BY id ORDER BY ingested_at) AS first_rn,
  row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS last_rn,
  count(*) OVER (PARTITION BY id) AS versions FROM card_txns)
SELECT f.id, f.Class AS first_class, l.Class AS current_class, f.ingested_at AS first_ingested_at,
       l.ingested_at AS current_ingested_at, f.versions
FROM r f JOIN r l ON f.id = l.id AND f.first_rn = 1 AND l.last_rn = 1
WHERE f.Class IS DISTINCT FROM l.Class
