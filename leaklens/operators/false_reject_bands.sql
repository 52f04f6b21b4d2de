-- Reading bands of false rejects per channel when there are more than 5 of them.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
k AS (SELECT count(*) FILTER (WHERE verdict = 'NOK' AND audit_verdict = 'OK') AS fr_total,
             count(*) FILTER (WHERE verdict = 'OK' AND audit_verdict = 'NOK') AS escape_total FROM t),
r AS (SELECT 1 AS channel, p1 AS value FROM t WHERE verdict = 'NOK' AND audit_verdict = 'OK' UNION ALL
      SELECT 2, p2 FROM t WHERE verdict = 'NOK' AND audit_verdict = 'OK' UNION ALL
      SELECT 3, p3 FROM t WHERE verdict = 'NOK' AND audit_verdict = 'OK' UNION ALL
      SELECT 4, p4 FROM t WHERE verdict = 'NOK' AND audit_verdict = 'OK'),
g AS (SELECT channel, count(value) AS n, avg(value) AS mean, min(value) AS band_lo, max(value) AS band_hi
      FROM r GROUP BY channel)
SELECT g.channel::INTEGER AS channel, k.fr_total, g.n, g.mean, g.band_lo, g.band_hi, k.escape_total,
       k.escape_total > 5 AS many_escapes
FROM g, k WHERE k.fr_total > 5 AND g.n > 0
