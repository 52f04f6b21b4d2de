-- Sheet verdict counts beside unscreened reading statistics per channel.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
s AS (SELECT sheet, count(*) AS tests, count(*) FILTER (WHERE verdict = 'OK') AS ok,
             count(*) FILTER (WHERE verdict = 'NOK') AS nok FROM t GROUP BY sheet),
r AS (SELECT sheet, 1 AS channel, p1 AS value FROM t UNION ALL SELECT sheet, 2, p2 FROM t UNION ALL
      SELECT sheet, 3, p3 FROM t UNION ALL SELECT sheet, 4, p4 FROM t),
g AS (SELECT sheet, channel, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
             max(value) AS max FROM r GROUP BY sheet, channel)
SELECT g.sheet, g.channel::INTEGER AS channel, s.tests, s.ok, s.nok,
       CASE WHEN s.ok + s.nok > 0 THEN 100.0::DOUBLE * s.ok / (s.ok + s.nok) END AS yield_decided,
       g.n, g.mean, g.sd, g.min, g.max
FROM g JOIN s USING (sheet) WHERE g.n > 0
