-- Pearson matrix of the channels, pairwise-complete and with nulls as 0.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
w AS (SELECT test_id, 1 AS ch, p1 AS v FROM t UNION ALL SELECT test_id, 2, p2 FROM t UNION ALL
      SELECT test_id, 3, p3 FROM t UNION ALL SELECT test_id, 4, p4 FROM t),
pairs AS (SELECT x.ch AS a, y.ch AS b, x.v AS xv, y.v AS yv FROM w x JOIN w y USING (test_id)),
m AS (SELECT unnest(['pairwise', 'zero']) AS mode),
d AS (SELECT mode, a, b, CASE WHEN mode = 'zero' THEN coalesce(xv, 0.0) ELSE xv END AS xv,
             CASE WHEN mode = 'zero' THEN coalesce(yv, 0.0) ELSE yv END AS yv FROM pairs, m),
g AS (SELECT mode, a, b, count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS n,
             covar_pop(xv, yv) AS c, stddev_pop(xv) FILTER (WHERE yv IS NOT NULL) AS sx,
             stddev_pop(yv) FILTER (WHERE xv IS NOT NULL) AS sy FROM d GROUP BY mode, a, b)
SELECT mode, a::INTEGER AS a, b::INTEGER AS b, n,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN greatest(-1.0, least(1.0, c / (sx * sy))) END AS r
FROM g
