-- Mentions of channels 1-4 on audit-NOK tests of the audit population.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
p AS (SELECT * FROM t WHERE audit_verdict = 'NOK' AND sheet = CASE WHEN EXISTS
        (SELECT 1 FROM t WHERE sheet = 'bimal değerleri') THEN 'bimal değerleri' ELSE 'Sayfa1' END),
m AS (SELECT count(*) AS m FROM p),
c AS (SELECT unnest([1, 2, 3, 4]) AS channel),
x AS (SELECT v AS channel, count(*) AS mentions FROM (SELECT unnest(failed_channels) AS v FROM p) GROUP BY v)
SELECT c.channel::INTEGER AS channel, coalesce(x.mentions, 0)::BIGINT AS mentions,
       CASE WHEN m.m > 0 THEN 100.0::DOUBLE * coalesce(x.mentions, 0) / m.m ELSE 0.0 END AS pct
FROM c CROSS JOIN m LEFT JOIN x ON x.channel = c.channel
