-- Two-by-two table of paired tests with margins, nine rows.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
p AS (SELECT verdict, audit_verdict FROM t
      WHERE sheet = CASE WHEN EXISTS (SELECT 1 FROM t WHERE sheet = 'bimal değerleri')
                         THEN 'bimal değerleri' ELSE 'Sayfa1' END
        AND verdict IN ('OK', 'NOK') AND audit_verdict IN ('OK', 'NOK')),
v AS (SELECT unnest(['OK', 'NOK', 'All']) AS verdict),
a AS (SELECT unnest(['OK', 'NOK', 'All']) AS audit_verdict)
SELECT v.verdict, a.audit_verdict,
       (SELECT count(*) FROM p WHERE (v.verdict = 'All' OR p.verdict = v.verdict)
                                 AND (a.audit_verdict = 'All' OR p.audit_verdict = a.audit_verdict)) AS n
FROM v CROSS JOIN a
