-- with: _corr
SELECT row_number() OVER (ORDER BY abs(r) DESC, i, j)::INTEGER AS rank, a AS feature_1, b AS feature_2, r AS correlation,
  CASE WHEN abs(r) >= 0.9e0 THEN 'Very Strong' WHEN abs(r) >= 0.7e0 THEN 'Strong' WHEN abs(r) >= 0.5e0 THEN 'Moderate' ELSE 'Weak' END AS strength,
  CASE WHEN r > 0 THEN 'Positive' ELSE 'Negative' END AS direction
FROM corr WHERE i < j AND r IS NOT NULL AND abs(r) >= 0.7e0
