-- Counts by verdict, shift, sheet and channel, and the covered date range.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests)
SELECT 'verdict' AS dimension, verdict AS key, count(*) AS n, NULL::TIMESTAMP AS first_test,
       NULL::TIMESTAMP AS last_test, NULL::BIGINT AS days FROM t WHERE verdict IS NOT NULL GROUP BY verdict
UNION ALL SELECT 'shift', shift, count(*), NULL, NULL, NULL FROM t WHERE shift IS NOT NULL GROUP BY shift
UNION ALL SELECT 'sheet', sheet, count(*), NULL, NULL, NULL FROM t WHERE sheet IS NOT NULL GROUP BY sheet
UNION ALL SELECT 'channel', k, n, NULL, NULL, NULL FROM (
  SELECT '1' AS k, count(p1) AS n FROM t UNION ALL SELECT '2', count(p2) FROM t UNION ALL
  SELECT '3', count(p3) FROM t UNION ALL SELECT '4', count(p4) FROM t) WHERE n > 0
UNION ALL SELECT 'dates', NULL, count(tested_at), min(tested_at), max(tested_at),
       floor(epoch(max(tested_at) - min(tested_at)) / 86400.0)::BIGINT FROM t
