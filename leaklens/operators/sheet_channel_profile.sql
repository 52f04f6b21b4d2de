-- Channel yield and passing-reading statistics within each sheet.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT sheet, verdict, failed_channels, 1 AS channel, p1 AS value FROM t UNION ALL
      SELECT sheet, verdict, failed_channels, 2, p2 FROM t UNION ALL
      SELECT sheet, verdict, failed_channels, 3, p3 FROM t UNION ALL
      SELECT sheet, verdict, failed_channels, 4, p4 FROM t),
a AS (SELECT sheet, channel, value, value BETWEEN 0 AND 3.5 AS plausible,
             CASE WHEN coalesce(list_contains(failed_channels, channel), false) THEN 'NOK'
                  WHEN verdict IN ('OK', 'NOK') THEN 'OK' ELSE 'UNKNOWN' END AS cv
      FROM r WHERE value IS NOT NULL)
SELECT sheet, channel::INTEGER AS channel, count(*) AS total,
       count(*) FILTER (WHERE plausible AND cv = 'OK') AS ok, count(*) FILTER (WHERE plausible AND cv = 'NOK') AS nok,
       count(*) FILTER (WHERE plausible AND cv = 'UNKNOWN') AS unknown, count(*) FILTER (WHERE NOT plausible) AS implausible,
       100.0::DOUBLE * count(*) FILTER (WHERE plausible AND cv = 'OK') / count(*) AS ok_pct,
       avg(value) FILTER (WHERE plausible AND cv = 'OK') AS ok_mean,
       stddev_samp(value) FILTER (WHERE plausible AND cv = 'OK') AS ok_sd
FROM a GROUP BY sheet, channel
