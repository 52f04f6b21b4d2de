-- Tests of the audit sheet, or of the default sheet when there is none.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests)
SELECT test_id, sheet, verdict, audit_verdict FROM t
WHERE sheet = CASE WHEN EXISTS (SELECT 1 FROM t WHERE sheet = 'bimal değerleri') THEN 'bimal değerleri' ELSE 'Sayfa1' END
