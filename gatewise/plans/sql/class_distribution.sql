-- with: _current
SELECT Class, count(*) AS n, 100.0e0 * count(*) / (SELECT count(*) FROM cur) AS pct FROM cur GROUP BY Class
