-- Slope over test time (null dates last, ties by test_id) and volatility of successive steps.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT test_id, tested_at, 1 AS channel, p1 AS value FROM t UNION ALL
      SELECT test_id, tested_at, 2, p2 FROM t UNION ALL SELECT test_id, tested_at, 3, p3 FROM t UNION ALL
      SELECT test_id, tested_at, 4, p4 FROM t),
o AS (SELECT channel, value,
             (row_number() OVER (PARTITION BY channel ORDER BY tested_at NULLS LAST, test_id) - 1)::DOUBLE AS pos,
             value - lag(value) OVER (PARTITION BY channel ORDER BY tested_at NULLS LAST, test_id) AS step
      FROM r WHERE value IS NOT NULL),
g AS (SELECT channel, count(*) AS n, regr_slope(value, pos) AS slope, stddev_pop(step) AS volatility
      FROM o GROUP BY channel)
SELECT channel::INTEGER AS channel, n, slope, CASE WHEN slope > 0 THEN 'increasing' ELSE 'decreasing' END AS trend,
       volatility
FROM g WHERE n > 10
