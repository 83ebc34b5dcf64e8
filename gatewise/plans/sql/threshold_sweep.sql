-- with: _sweep
SELECT * FROM sweep
