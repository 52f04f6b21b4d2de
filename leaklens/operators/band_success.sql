-- Every candidate band (201 centers x 11 widths per channel) with its share of passing readings.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
r AS (SELECT verdict, 1 AS channel, p1 AS value FROM t UNION ALL SELECT verdict, 2, p2 FROM t UNION ALL
      SELECT verdict, 3, p3 FROM t UNION ALL SELECT verdict, 4, p4 FROM t),
v AS (SELECT * FROM r WHERE value IS NOT NULL),
m AS (SELECT channel, greatest(0.0, min(value)) AS a, least(3.0, max(value)) AS b,
             least(greatest(CASE WHEN count(*) < 2 THEN 0.1 ELSE stddev_samp(value) END * 0.75, 0.05), 0.2) AS w0
      FROM v GROUP BY channel),
c AS (SELECT channel, i, a + i * (b - a) / 200.0 AS center, w0 FROM m,
             range(0, CASE WHEN b >= a THEN 201 ELSE 1 END) AS g(i)),
g AS (SELECT channel, i::INTEGER AS i, j::INTEGER AS j, center, j * 1.6::DOUBLE * w0 / 10.0 AS width FROM c,
             range(0, 11) AS h(j)),
b AS (SELECT *, greatest(0.0, center - width / 2.0) AS lo, least(3.0, center + width / 2.0) AS hi FROM g),
s AS (SELECT b.channel, b.i, b.j, count(v.value) AS n, count(v.value) FILTER (WHERE v.verdict = 'OK') AS ok
      FROM b LEFT JOIN v ON v.channel = b.channel AND v.value BETWEEN b.lo AND b.hi GROUP BY b.channel, b.i, b.j)
SELECT b.channel::INTEGER AS channel, b.i, b.j, b.center, b.width, b.lo, b.hi, s.n, s.ok,
       CASE WHEN s.n > 0 THEN s.ok::DOUBLE / s.n ELSE 0.0 END AS success
FROM b JOIN s USING (channel, i, j)
