-- Model inputs of both presets per test.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests)
SELECT 'base' AS preset, test_id, coalesce(p1, 0.0) AS p1, coalesce(p2, 0.0) AS p2, coalesce(p3, 0.0) AS p3,
       coalesce(p4, 0.0) AS p4, CASE WHEN shift IN ('GECE', 'AKSAM') THEN 1 ELSE 0 END AS night,
       (verdict = 'OK')::INTEGER AS label
FROM t WHERE NOT (coalesce(p1, 0.0) = 0 AND coalesce(p2, 0.0) = 0 AND coalesce(p3, 0.0) = 0 AND coalesce(p4, 0.0) = 0)
UNION ALL
SELECT 'large', test_id, coalesce(p1, 0.0), coalesce(p2, 0.0), coalesce(p3, 0.0), coalesce(p4, 0.0), 0,
       (verdict = 'NOK')::INTEGER FROM t
