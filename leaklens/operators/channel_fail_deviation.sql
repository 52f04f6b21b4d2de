-- Mean plausible NOK reading minus mean plausible OK reading per channel (channel attribution).
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (
  SELECT verdict, failed_channels, 1 AS channel, p1 AS value FROM t UNION ALL
  SELECT verdict, failed_channels, 2, p2 FROM t UNION ALL
  SELECT verdict, failed_channels, 3, p3 FROM t UNION ALL
  SELECT verdict, failed_channels, 4, p4 FROM t),
a AS (
  SELECT channel, value,
         CASE WHEN coalesce(list_contains(failed_channels, channel), false) THEN 'NOK'
              WHEN verdict IN ('OK', 'NOK') THEN 'OK' ELSE 'UNKNOWN' END AS cv
  FROM r WHERE value BETWEEN 0 AND 3.5),
g AS (SELECT channel, avg(value) FILTER (WHERE cv = 'OK') AS ok_mean,
             avg(value) FILTER (WHERE cv = 'NOK') AS nok_mean FROM a GROUP BY channel)
SELECT channel::INTEGER AS channel, ok_mean, nok_mean, nok_mean - ok_mean AS deviation,
       CASE WHEN ok_mean = 0 THEN 0.0 ELSE 100.0::DOUBLE * (nok_mean - ok_mean) / ok_mean END AS deviation_pct
FROM g WHERE ok_mean IS NOT NULL AND nok_mean IS NOT NULL
