-- Statistics of OK readings per channel when there are 3, else of all readings.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT verdict, 1 AS channel, p1 AS value, p1_is_range AS rng FROM t UNION ALL
      SELECT verdict, 2, p2, p2_is_range FROM t UNION ALL SELECT verdict, 3, p3, p3_is_range FROM t UNION ALL
      SELECT verdict, 4, p4, p4_is_range FROM t),
c AS (SELECT channel, count(value) FILTER (WHERE verdict = 'OK') AS n_ok, count(value) AS n_all,
             count(*) FILTER (WHERE verdict = 'OK') AS ok_tests,
             count(*) FILTER (WHERE verdict = 'OK' AND rng) AS ok_ranges FROM r GROUP BY channel),
b AS (SELECT r.channel, r.value, CASE WHEN c.n_ok >= 3 THEN 'ok' ELSE 'all' END AS basis FROM r JOIN c USING (channel)
      WHERE r.value IS NOT NULL AND (c.n_ok < 3 OR r.verdict = 'OK') AND (c.n_ok >= 3 OR c.n_all >= 3))
SELECT b.channel::INTEGER AS channel, basis, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sd_pop,
       min(value) AS min, max(value) AS max, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
       CASE WHEN any_value(c.ok_tests) > 0 THEN any_value(c.ok_ranges)::DOUBLE / any_value(c.ok_tests) END AS range_share
FROM b JOIN c USING (channel) GROUP BY b.channel, basis
