-- with: _feature_long
, st AS (SELECT "column", count(v) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM fl WHERE v IS NOT NULL GROUP BY "column"),
bw AS (SELECT *, s * pow(n, -0.2e0) AS h FROM st WHERE n >= 2 AND s > 0),
grid AS (SELECT "column", k::INTEGER AS point, lo - 3 * h + k * (hi - lo + 6 * h) / 199 AS x, n, h FROM bw, range(0, 200) AS t(k))
SELECT g."column", g.point, g.x, sum(exp(-0.5e0 * ((g.x - fl.v) / g.h) * ((g.x - fl.v) / g.h))) / (sqrt(2 * pi()) * g.n * g.h) AS density
FROM grid g JOIN fl ON fl."column" = g."column" AND fl.v IS NOT NULL GROUP BY g."column", g.point, g.x, g.n, g.h
