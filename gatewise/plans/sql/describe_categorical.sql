WITH long AS (UNPIVOT (SELECT study_name, state, run_id FROM trials) ON study_name, state, run_id INTO NAME "column" VALUE value),
f AS (SELECT "column", value, count(*) AS freq FROM long GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY freq DESC, value::BLOB) AS rk FROM f) WHERE rk = 1)
SELECT f.column, sum(f.freq) AS count, count(*) AS unique, any_value(top.value) AS top, any_value(top.freq) AS freq
FROM f JOIN top USING ("column") GROUP BY f.column
