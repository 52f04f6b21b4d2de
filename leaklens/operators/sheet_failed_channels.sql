-- Mentions of channels 1-4 among NOK tests per sheet, zero-filled.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
s AS (SELECT DISTINCT sheet FROM t),
c AS (SELECT unnest([1, 2, 3, 4]) AS channel),
m AS (SELECT sheet, x AS channel, count(*) AS mentions
      FROM (SELECT sheet, unnest(failed_channels) AS x FROM t WHERE verdict = 'NOK')
      WHERE x BETWEEN 1 AND 4 GROUP BY sheet, x)
SELECT s.sheet, c.channel::INTEGER AS channel, coalesce(m.mentions, 0)::BIGINT AS mentions
FROM s CROSS JOIN c LEFT JOIN m ON m.sheet = s.sheet AND m.channel = c.channel
