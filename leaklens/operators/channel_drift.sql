-- Least-squares slope of readings on their load-order position per channel.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT test_id, 1 AS channel, p1 AS value FROM t UNION ALL SELECT test_id, 2, p2 FROM t UNION ALL
      SELECT test_id, 3, p3 FROM t UNION ALL SELECT test_id, 4, p4 FROM t),
o AS (SELECT channel, value, (row_number() OVER (PARTITION BY channel ORDER BY test_id) - 1)::DOUBLE AS pos
      FROM r WHERE value IS NOT NULL),
g AS (SELECT channel, count(*) AS n, regr_slope(value, pos) AS s FROM o GROUP BY channel)
SELECT channel::INTEGER AS channel, n, CASE WHEN n > 10 THEN s END AS slope,
       CASE WHEN n <= 10 OR abs(s) < 0.001 THEN 'stable' WHEN s > 0 THEN 'increasing' ELSE 'decreasing' END AS drift
FROM g
