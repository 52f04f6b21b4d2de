-- Recorded interval extremes, mean width and bounds by test verdict per channel.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT verdict, 1 AS channel, p1 AS v, p1_lo AS lo, p1_hi AS hi FROM t UNION ALL
      SELECT verdict, 2, p2, p2_lo, p2_hi FROM t UNION ALL SELECT verdict, 3, p3, p3_lo, p3_hi FROM t UNION ALL
      SELECT verdict, 4, p4, p4_lo, p4_hi FROM t)
SELECT channel::INTEGER AS channel, min(lo) AS min_lo, max(hi) AS max_hi, avg(hi - lo) AS mean_width,
       avg(lo) FILTER (WHERE verdict = 'OK') AS ok_mean_lo, avg(hi) FILTER (WHERE verdict = 'OK') AS ok_mean_hi,
       avg(lo) FILTER (WHERE verdict = 'NOK') AS nok_mean_lo, avg(hi) FILTER (WHERE verdict = 'NOK') AS nok_mean_hi,
       quantile_cont(lo, 0.25) FILTER (WHERE verdict = 'OK') AS typical_lo,
       quantile_cont(hi, 0.75) FILTER (WHERE verdict = 'OK') AS typical_hi
FROM r WHERE v IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL GROUP BY channel
