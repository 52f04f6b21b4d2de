WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
     chosen AS (SELECT CASE WHEN bool_or(sheet = 'bimal değerleri') THEN 'bimal değerleri' ELSE 'Sayfa1' END AS sheet FROM t),
     pairs AS (
         SELECT a.test_id, a.audit_verdict, l.test_id AS line_test_id, l.verdict AS line_verdict,
                a.tested_at - l.tested_at AS apart,
                row_number() OVER (PARTITION BY a.test_id ORDER BY l.tested_at DESC, l.test_id DESC) AS k
         FROM t a
         LEFT JOIN t l ON l.sheet <> (SELECT sheet FROM chosen) AND l.workbook = a.workbook
                      AND l.serial_no = a.serial_no AND l.tested_at <= a.tested_at
         WHERE a.sheet = (SELECT sheet FROM chosen) AND a.audit_verdict IS NOT NULL
     )
SELECT test_id, audit_verdict, line_test_id, line_verdict,
       CAST(floor(epoch(apart) / 86400) AS BIGINT) AS days,
       CASE WHEN line_verdict = 'OK' AND audit_verdict = 'OK' THEN 'both_ok'
            WHEN line_verdict = 'NOK' AND audit_verdict = 'NOK' THEN 'both_nok'
            WHEN line_verdict = 'OK' AND audit_verdict = 'NOK' THEN 'escape'
            WHEN line_verdict = 'NOK' AND audit_verdict = 'OK' THEN 'false_reject' END AS outcome
FROM pairs WHERE k = 1
