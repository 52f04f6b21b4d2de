-- r squared of line and audit pass flags; 0 below 10 tests or without variance.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
f AS (SELECT (verdict = 'OK')::INTEGER AS x, (audit_verdict = 'OK')::INTEGER AS y
      FROM t WHERE verdict IS NOT NULL AND audit_verdict IS NOT NULL),
s AS (SELECT count(*) AS n, sum(x)::DOUBLE AS sx, sum(y)::DOUBLE AS sy, sum(x * y)::DOUBLE AS sxy FROM f)
SELECT n, CASE WHEN n >= 10 AND n * sx - sx * sx > 0 AND n * sy - sy * sy > 0
               THEN pow((n * sxy - sx * sy) / sqrt((n * sx - sx * sx) * (n * sy - sy * sy)), 2)
               ELSE 0.0 END AS r2
FROM s
