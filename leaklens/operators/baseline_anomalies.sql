-- Plausible readings over 3 sample deviations from the plausible channel-OK baseline, top 10 per channel.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT test_id, verdict, failed_channels, 1 AS channel, p1 AS value FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 2, p2 FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 3, p3 FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 4, p4 FROM t),
a AS (SELECT *, CASE WHEN coalesce(list_contains(failed_channels, channel), false) THEN 'NOK'
                     WHEN verdict IN ('OK', 'NOK') THEN 'OK' ELSE 'UNKNOWN' END AS cv
      FROM r WHERE value BETWEEN 0 AND 3.5),
s AS (SELECT channel, count(*) AS bn, avg(value) AS bm, stddev_samp(value) AS bsd FROM a WHERE cv = 'OK'
      GROUP BY channel HAVING count(*) > 10),
z AS (SELECT a.channel, a.test_id, a.value, a.verdict,
             CASE WHEN s.bsd = 0 THEN 0.0 ELSE abs(a.value - s.bm) / s.bsd END AS z FROM a JOIN s USING (channel)),
k AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY z DESC, test_id) AS rank FROM z WHERE z > 3)
SELECT channel::INTEGER AS channel, rank::INTEGER AS rank, test_id, value, z, verdict FROM k WHERE rank <= 10
