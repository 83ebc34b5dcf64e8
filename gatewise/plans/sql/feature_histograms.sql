-- with: _feature_long
, grid AS (SELECT "column", k::INTEGER AS bin, lo + k * (hi - lo) / 20 AS lo, lo + (k + 1) * (hi - lo) / 20 AS hi FROM rng, range(0, 20) AS t(k) WHERE lo IS NOT NULL)
SELECT g."column", g.bin, g.lo, g.hi, count(fb.v) AS n FROM grid g LEFT JOIN fb USING ("column", bin) GROUP BY ALL
