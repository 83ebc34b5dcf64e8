-- with: _current
SELECT Class, count(*) AS n, (SELECT count(*) FROM lab) * 1.0e0 / ((SELECT count(DISTINCT Class) FROM lab) * count(*)) AS weight
FROM lab GROUP BY Class
