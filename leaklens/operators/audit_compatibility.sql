-- Compatibility of every candidate band center with the audit verdicts.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT verdict, audit_verdict, 1 AS channel, p1 AS value FROM t UNION ALL
      SELECT verdict, audit_verdict, 2, p2 FROM t UNION ALL SELECT verdict, audit_verdict, 3, p3 FROM t UNION ALL
      SELECT verdict, audit_verdict, 4, p4 FROM t),
v AS (SELECT * FROM r WHERE value IS NOT NULL),
m AS (SELECT channel, greatest(0.0, min(value)) AS a, least(3.0, max(value)) AS b FROM v GROUP BY channel),
c AS (SELECT channel, i::INTEGER AS i, a + i * (b - a) / 200.0 AS center
      FROM m, range(0, CASE WHEN b >= a THEN 201 ELSE 1 END) AS g(i)),
d AS (SELECT c.channel, c.i, c.center,
             min(abs(v.value - c.center)) FILTER (WHERE v.audit_verdict = 'OK') AS d_aok,
             min(abs(v.value - c.center)) FILTER (WHERE v.verdict = 'NOK' AND v.audit_verdict = 'OK') AS d_fr,
             min(abs(v.value - c.center)) FILTER (WHERE v.audit_verdict = 'NOK') AS d_anok
      FROM c JOIN v USING (channel) GROUP BY c.channel, c.i, c.center),
s AS (SELECT 1 AS channel, count(*) FILTER (WHERE coalesce(list_contains(failed_channels, 1), false))::DOUBLE / count(*) AS share FROM t
      UNION ALL SELECT 2, count(*) FILTER (WHERE coalesce(list_contains(failed_channels, 2), false))::DOUBLE / count(*) FROM t
      UNION ALL SELECT 3, count(*) FILTER (WHERE coalesce(list_contains(failed_channels, 3), false))::DOUBLE / count(*) FROM t
      UNION ALL SELECT 4, count(*) FILTER (WHERE coalesce(list_contains(failed_channels, 4), false))::DOUBLE / count(*) FROM t),
h AS (SELECT count(audit_verdict) > 0 AS has_audit FROM t),
terms AS (
  SELECT d.*, list_filter([1.5 * exp(-0.3 * d_aok), exp(-0.5 * d_fr), CASE WHEN d_fr < 0.1 THEN 1.2 END,
                           1.0 - exp(-2.0 * d_anok), 1.0 - s.share], lambda x: x IS NOT NULL) AS ts
  FROM d JOIN s USING (channel))
SELECT channel::INTEGER AS channel, i, center,
       CASE WHEN h.has_audit THEN CASE WHEN len(ts) > 0 THEN list_sum(ts) / len(ts) ELSE 0.5 END
            WHEN d_aok IS NOT NULL THEN exp(-d_aok) ELSE 0.5 END AS score
FROM terms, h
