-- Envelope of the recorded interval bounds per channel, overall, by verdict and for OK tests.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT verdict, 1 AS channel, p1_lo AS lo, p1_hi AS hi FROM t UNION ALL SELECT verdict, 2, p2_lo, p2_hi FROM t
      UNION ALL SELECT verdict, 3, p3_lo, p3_hi FROM t UNION ALL SELECT verdict, 4, p4_lo, p4_hi FROM t)
SELECT channel::INTEGER AS channel, min(lo) AS min_lo, max(hi) AS max_hi, quantile_cont(lo, 0.25) AS q25_lo,
       quantile_cont(hi, 0.75) AS q75_hi, avg(lo) AS mean_lo, stddev_samp(lo) AS sd_lo, avg(hi) AS mean_hi,
       stddev_samp(hi) AS sd_hi, avg(lo) FILTER (WHERE verdict = 'OK') AS ok_mean_lo,
       avg(hi) FILTER (WHERE verdict = 'OK') AS ok_mean_hi, avg(lo) FILTER (WHERE verdict = 'NOK') AS nok_mean_lo,
       avg(hi) FILTER (WHERE verdict = 'NOK') AS nok_mean_hi,
       quantile_cont(lo, 0.05) FILTER (WHERE verdict = 'OK') AS ok_band_lo,
       quantile_cont(hi, 0.95) FILTER (WHERE verdict = 'OK') AS ok_band_hi
FROM r WHERE lo IS NOT NULL AND hi IS NOT NULL GROUP BY channel
