-- Readings strictly outside their channel's 1.5 IQR fences.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT test_id, 1 AS channel, p1 AS value FROM t UNION ALL SELECT test_id, 2, p2 FROM t UNION ALL
      SELECT test_id, 3, p3 FROM t UNION ALL SELECT test_id, 4, p4 FROM t),
q AS (SELECT channel, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75
      FROM r WHERE value IS NOT NULL GROUP BY channel),
f AS (SELECT channel, q25 - 1.5 * (q75 - q25) AS lower, q75 + 1.5 * (q75 - q25) AS upper FROM q)
SELECT r.channel::INTEGER AS channel, r.test_id, r.value, f.lower, f.upper
FROM r JOIN f USING (channel) WHERE r.value < f.lower OR r.value > f.upper
