-- with: _split_rows
SELECT split, Class, n, 100.0e0 * n / (SELECT n FROM t) AS pct FROM rows
