-- Score, grade and flags per channel from yield and passing-reading stability.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT test_id, verdict, failed_channels, 1 AS channel, p1 AS value FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 2, p2 FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 3, p3 FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 4, p4 FROM t),
a AS (SELECT channel, value, value BETWEEN 0 AND 3.5 AS plausible,
             CASE WHEN coalesce(list_contains(failed_channels, channel), false) THEN 'NOK'
                  WHEN verdict IN ('OK', 'NOK') THEN 'OK' ELSE 'UNKNOWN' END AS cv
      FROM r WHERE value IS NOT NULL),
y AS (SELECT channel, 100.0::DOUBLE * count(*) FILTER (WHERE plausible AND cv = 'OK') / count(*) AS ok_pct,
             100.0::DOUBLE * count(*) FILTER (WHERE plausible AND cv = 'NOK') / count(*) AS nok_pct,
             avg(value) FILTER (WHERE plausible AND cv = 'OK') AS mean,
             stddev_samp(value) FILTER (WHERE plausible AND cv = 'OK') AS sd,
             count(*) FILTER (WHERE plausible AND cv = 'OK') AS bn
      FROM a GROUP BY channel),
z AS (SELECT a.channel, count(*) AS anomalies FROM a JOIN y USING (channel)
      WHERE a.plausible AND y.bn > 10 AND CASE WHEN y.sd = 0 THEN 0.0 ELSE abs(a.value - y.mean) / y.sd END > 3
      GROUP BY a.channel),
s AS (SELECT y.*, coalesce(z.anomalies, 0) AS anomalies,
             CASE WHEN mean > 0 AND sd IS NOT NULL THEN 1.0 / (1.0 + sd / mean) ELSE 1.0 END AS stability
      FROM y LEFT JOIN z USING (channel))
SELECT channel::INTEGER AS channel, ok_pct, nok_pct, stability, 0.7 * ok_pct + 30.0 * stability AS score,
       CASE WHEN 0.7 * ok_pct + 30.0 * stability > 80 THEN 'excellent'
            WHEN 0.7 * ok_pct + 30.0 * stability > 60 THEN 'stable' ELSE 'critical' END AS grade,
       nok_pct > 20 AS high_failure, anomalies > 5 AS many_anomalies
FROM s
