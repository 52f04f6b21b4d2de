-- Best and worst channel by the share of plausible channel-OK readings; ties to the lowest channel.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT verdict, failed_channels, 1 AS channel, p1 AS value FROM t UNION ALL
      SELECT verdict, failed_channels, 2, p2 FROM t UNION ALL SELECT verdict, failed_channels, 3, p3 FROM t UNION ALL
      SELECT verdict, failed_channels, 4, p4 FROM t),
y AS (SELECT channel, 100.0::DOUBLE * count(*) FILTER (WHERE value BETWEEN 0 AND 3.5
               AND NOT coalesce(list_contains(failed_channels, channel), false) AND verdict IN ('OK', 'NOK')) / count(*) AS ok_pct
      FROM r WHERE value IS NOT NULL GROUP BY channel)
SELECT channel::INTEGER AS channel, ok_pct,
       row_number() OVER (ORDER BY ok_pct DESC, channel) = 1 AS is_best,
       row_number() OVER (ORDER BY ok_pct ASC, channel) = 1 AS is_worst
FROM y
