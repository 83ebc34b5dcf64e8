-- with: _corr
SELECT a, b, n, r FROM corr
