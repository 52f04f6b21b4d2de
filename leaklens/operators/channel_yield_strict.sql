-- Strict rule: a non-empty failed list decides each channel; else the test verdict (UNKNOWN uncounted).
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (
  SELECT verdict, failed_channels, 1 AS channel, p1 AS value FROM t UNION ALL
  SELECT verdict, failed_channels, 2, p2 FROM t UNION ALL
  SELECT verdict, failed_channels, 3, p3 FROM t UNION ALL
  SELECT verdict, failed_channels, 4, p4 FROM t),
g AS (
  SELECT channel,
    count(*) FILTER (WHERE CASE WHEN len(failed_channels) > 0 THEN NOT list_contains(failed_channels, channel)
                                ELSE verdict = 'OK' END) AS ok,
    count(*) FILTER (WHERE CASE WHEN len(failed_channels) > 0 THEN list_contains(failed_channels, channel)
                                ELSE verdict = 'NOK' END) AS nok
  FROM r WHERE value IS NOT NULL GROUP BY channel)
SELECT channel::INTEGER AS channel, ok, nok, ok + nok AS total,
       100.0::DOUBLE * ok / (ok + nok) AS ok_pct, 100.0::DOUBLE * nok / (ok + nok) AS nok_pct
FROM g WHERE ok + nok > 0
