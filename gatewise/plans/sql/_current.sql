-- Current transactions: per id, the delivery with the greatest ingested_at.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn FROM card_txns) WHERE rn = 1
), lab AS (SELECT * FROM cur WHERE Class IS NOT NULL)
