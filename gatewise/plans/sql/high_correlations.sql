-- with: _corr
SELECT row_number() OVER (ORDER BY abs(r) DESC, i, j)::INTEGER AS rank, a, b, r FROM corr WHERE i < j AND r IS NOT NULL AND abs(r) >= 0.7e0
