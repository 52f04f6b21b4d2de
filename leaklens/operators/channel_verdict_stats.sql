-- Plausible readings per channel and channel verdict, with the OK band and raw interval extremes.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT verdict, failed_channels, 1 AS channel, p1 AS value, p1_lo AS lo, p1_hi AS hi FROM t UNION ALL
      SELECT verdict, failed_channels, 2, p2, p2_lo, p2_hi FROM t UNION ALL
      SELECT verdict, failed_channels, 3, p3, p3_lo, p3_hi FROM t UNION ALL
      SELECT verdict, failed_channels, 4, p4, p4_lo, p4_hi FROM t),
a AS (SELECT channel, value, lo, hi, value BETWEEN 0 AND 3.5 AS ok_range,
             CASE WHEN coalesce(list_contains(failed_channels, channel), false) THEN 'NOK'
                  WHEN verdict IN ('OK', 'NOK') THEN 'OK' ELSE 'UNKNOWN' END AS cv
      FROM r WHERE value IS NOT NULL),
x AS (SELECT channel, min(lo) AS min_lo, max(hi) AS max_hi FROM a GROUP BY channel),
g AS (SELECT channel, cv, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
             stddev_samp(value) AS sd, min(value) AS min, max(value) AS max, quantile_cont(value, 0.25) AS q25,
             quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.025) AS q025, quantile_cont(value, 0.975) AS q975
      FROM a WHERE ok_range GROUP BY channel, cv)
SELECT channel::INTEGER AS channel, cv AS channel_verdict, n, mean, median, sd, min, max, q25, q75,
       CASE WHEN cv = 'OK' THEN q75 - q25 END AS iqr, CASE WHEN cv = 'OK' THEN q025 END AS band_lo,
       CASE WHEN cv = 'OK' THEN q975 END AS band_hi, min_lo, max_hi
FROM g JOIN x USING (channel)
