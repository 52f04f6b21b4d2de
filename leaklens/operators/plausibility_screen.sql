-- Implausible readings per channel: count, extremes and the first ten test ids.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT test_id, 1 AS channel, p1 AS value FROM t UNION ALL SELECT test_id, 2, p2 FROM t UNION ALL
      SELECT test_id, 3, p3 FROM t UNION ALL SELECT test_id, 4, p4 FROM t),
v AS (SELECT *, NOT (value BETWEEN 0 AND 3.5) AS bad FROM r WHERE value IS NOT NULL)
SELECT channel::INTEGER AS channel, count(*) FILTER (WHERE bad) AS n, min(value) FILTER (WHERE bad) AS min_value,
       max(value) FILTER (WHERE bad) AS max_value,
       coalesce(list_slice(list_sort(list(test_id) FILTER (WHERE bad)), 1, 10), []::BIGINT[]) AS sample_ids
FROM v GROUP BY channel
