-- Tests kept with both_ok and both_nok on, escape and false_reject off.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests)
SELECT test_id, CASE WHEN verdict = 'OK' AND audit_verdict = 'OK' THEN 'both_ok' ELSE 'both_nok' END AS outcome
FROM t WHERE (verdict = 'OK' AND audit_verdict = 'OK') OR (verdict = 'NOK' AND audit_verdict = 'NOK')
