-- Moments and spread figures per channel (population skewness and excess kurtosis).
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT 1 AS channel, p1 AS value FROM t UNION ALL SELECT 2, p2 FROM t UNION ALL
      SELECT 3, p3 FROM t UNION ALL SELECT 4, p4 FROM t),
m AS (SELECT channel, avg(value) AS mean FROM r WHERE value IS NOT NULL GROUP BY channel),
g AS (SELECT r.channel, count(*) AS n, m.mean, stddev_samp(value) AS sd_raw, min(value) AS min, max(value) AS max,
             quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
             avg(pow(value - m.mean, 2)) AS m2, avg(pow(value - m.mean, 3)) AS m3, avg(pow(value - m.mean, 4)) AS m4
      FROM r JOIN m USING (channel) WHERE value IS NOT NULL GROUP BY r.channel, m.mean),
s AS (SELECT *, CASE WHEN n < 2 THEN 0.1 ELSE sd_raw END AS sd FROM g)
SELECT channel::INTEGER AS channel, n, mean, sd, min, max, q25, median, q75,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
       sd / (mean + 1e-6) AS cv, least(greatest(sd * 0.75, 0.05), 0.2) AS w0,
       0.3 * least(greatest(sd * 0.75, 0.05), 0.2) AS spread
FROM s
