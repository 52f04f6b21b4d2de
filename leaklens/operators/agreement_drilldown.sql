-- The first 100 paired tests of each outcome, formatted for review.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
p AS (SELECT *, CASE WHEN verdict = 'OK' AND audit_verdict = 'OK' THEN 'both_ok'
                     WHEN verdict = 'NOK' AND audit_verdict = 'NOK' THEN 'both_nok'
                     WHEN verdict = 'OK' AND audit_verdict = 'NOK' THEN 'escape'
                     WHEN verdict = 'NOK' AND audit_verdict = 'OK' THEN 'false_reject' END AS outcome
      FROM t WHERE sheet = CASE WHEN EXISTS (SELECT 1 FROM t WHERE sheet = 'bimal değerleri')
                                THEN 'bimal değerleri' ELSE 'Sayfa1' END),
k AS (SELECT *, row_number() OVER (PARTITION BY outcome ORDER BY test_id) AS rank FROM p WHERE outcome IS NOT NULL)
SELECT outcome, rank::INTEGER AS rank, test_id, serial_no, coalesce(strftime(tested_at, '%d.%m.%Y'), '-') AS date,
       coalesce(printf('%.3f', p1), '-') AS p1_text, coalesce(printf('%.3f', p2), '-') AS p2_text,
       coalesce(printf('%.3f', p3), '-') AS p3_text, coalesce(printf('%.3f', p4), '-') AS p4_text,
       coalesce(note, '-') AS note_text
FROM k WHERE rank <= 100
