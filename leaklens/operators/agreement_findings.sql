-- Coded findings from the agreement rates; no rows without paired tests.
WITH r AS (
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
p AS (SELECT * FROM t WHERE sheet = CASE WHEN EXISTS (SELECT 1 FROM t WHERE sheet = 'bimal değerleri')
                                         THEN 'bimal değerleri' ELSE 'Sayfa1' END),
c AS (SELECT count(*) FILTER (WHERE verdict IN ('OK','NOK') AND audit_verdict IN ('OK','NOK')) AS paired,
             count(*) FILTER (WHERE verdict = 'OK' AND audit_verdict = 'OK') AS both_ok,
             count(*) FILTER (WHERE verdict = 'NOK' AND audit_verdict = 'NOK') AS both_nok,
             count(*) FILTER (WHERE verdict = 'OK' AND audit_verdict = 'NOK') AS escape,
             count(*) FILTER (WHERE verdict = 'NOK' AND audit_verdict = 'OK') AS false_reject
      FROM p)
SELECT paired, both_ok, both_nok, escape, false_reject,
  CASE WHEN paired > 0 THEN 100.0::DOUBLE * both_ok / paired ELSE 0.0 END AS both_ok_pct,
  CASE WHEN paired > 0 THEN 100.0::DOUBLE * both_nok / paired ELSE 0.0 END AS both_nok_pct,
  CASE WHEN paired > 0 THEN 100.0::DOUBLE * escape / paired ELSE 0.0 END AS escape_pct,
  CASE WHEN paired > 0 THEN 100.0::DOUBLE * false_reject / paired ELSE 0.0 END AS false_reject_pct,
  CASE WHEN paired > 0 THEN 100.0::DOUBLE * (both_ok + escape) / paired ELSE 0.0 END AS line_pass_pct,
  CASE WHEN paired > 0 THEN 100.0::DOUBLE * (both_ok + false_reject) / paired ELSE 0.0 END AS audit_pass_pct,
  CASE WHEN paired > 0 THEN 100.0::DOUBLE * both_ok / paired ELSE 0.0 END AS joint_pass_pct,
  CASE WHEN paired > 0 THEN 100.0 - 100.0::DOUBLE * both_ok / paired ELSE 0.0 END AS any_fail_pct
FROM c
)
SELECT 'escape' AS code, 'critical' AS severity, escape_pct AS pct FROM r WHERE paired > 0 AND escape > 0
UNION ALL SELECT 'false_reject', 'warning', false_reject_pct FROM r WHERE paired > 0 AND false_reject > 0
UNION ALL SELECT 'low_audit_pass', 'critical', audit_pass_pct FROM r WHERE paired > 0 AND audit_pass_pct < 70
UNION ALL SELECT 'high_joint_pass', 'success', joint_pass_pct FROM r WHERE paired > 0 AND joint_pass_pct > 95
