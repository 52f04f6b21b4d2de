-- Health score and risk from the passing baseline's size and population deviation.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT verdict, 1 AS channel, p1 AS value FROM t UNION ALL SELECT verdict, 2, p2 FROM t UNION ALL
      SELECT verdict, 3, p3 FROM t UNION ALL SELECT verdict, 4, p4 FROM t),
c AS (SELECT channel, count(value) FILTER (WHERE verdict = 'OK') AS n_ok, count(value) AS n_all FROM r GROUP BY channel),
b AS (SELECT r.channel, count(*) AS n, stddev_pop(value) AS sd_pop FROM r JOIN c USING (channel)
      WHERE value IS NOT NULL AND (c.n_ok < 3 OR r.verdict = 'OK') AND (c.n_ok >= 3 OR c.n_all >= 3)
      GROUP BY r.channel),
s AS (SELECT c.channel, b.n, b.sd_pop, 50.0 * least(b.n / 100.0, 1.0) + 50.0 / (1.0 + b.sd_pop) AS score
      FROM c LEFT JOIN b USING (channel) WHERE c.n_all > 0)
SELECT channel::INTEGER AS channel, n, sd_pop, score,
       CASE WHEN n IS NULL THEN 'unknown' WHEN score > 80 THEN 'low' WHEN score > 60 THEN 'medium' ELSE 'high' END AS risk
FROM s
