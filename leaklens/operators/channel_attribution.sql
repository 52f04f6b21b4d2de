-- Every measured channel of every test with its own verdict.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT test_id, verdict, failed_channels, 1 AS channel, p1 AS value FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 2, p2 FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 3, p3 FROM t UNION ALL
      SELECT test_id, verdict, failed_channels, 4, p4 FROM t)
SELECT test_id, channel, value, verdict,
       CASE WHEN coalesce(list_contains(failed_channels, channel), false) THEN 'NOK'
            WHEN verdict IN ('OK', 'NOK') THEN 'OK' ELSE 'UNKNOWN' END AS channel_verdict
FROM r WHERE value IS NOT NULL
