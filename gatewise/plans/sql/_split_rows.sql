-- with: _current
, c AS (SELECT Class, count(*) AS n_c FROM lab GROUP BY Class),
t AS (SELECT sum(n_c) AS n, ceil(0.15e0 * sum(n_c))::BIGINT AS n_test FROM c),
s1 AS (SELECT c.*, t.n, t.n - t.n_test AS kept, (t.n - t.n_test) * n_c // t.n AS f, (t.n - t.n_test) * n_c % t.n AS r FROM c, t),
a1 AS (SELECT *, f + CASE WHEN row_number() OVER (ORDER BY r DESC, Class) <= kept - sum(f) OVER () THEN 1 ELSE 0 END AS k1 FROM s1),
t2 AS (SELECT any_value(kept) AS m, any_value(kept) - ceil(0.15e0 / (0.7e0 + 0.15e0) * any_value(kept))::BIGINT AS kept2 FROM a1),
s2 AS (SELECT a1.*, t2.m, t2.kept2, t2.kept2 * k1 // t2.m AS f2, t2.kept2 * k1 % t2.m AS r2 FROM a1, t2),
a2 AS (SELECT *, f2 + CASE WHEN row_number() OVER (ORDER BY r2 DESC, Class) <= kept2 - sum(f2) OVER () THEN 1 ELSE 0 END AS tr FROM s2),
cells AS (SELECT 'train' AS split, Class, tr AS n FROM a2 UNION ALL SELECT 'val', Class, k1 - tr FROM a2
          UNION ALL SELECT 'test', Class, n_c - k1 FROM a2),
rows AS (SELECT split, Class, n FROM cells WHERE n > 0
         UNION ALL SELECT split, NULL, sum(n) FROM cells GROUP BY split HAVING sum(n) > 0
         UNION ALL SELECT 'total', NULL, sum(n) FROM cells)
