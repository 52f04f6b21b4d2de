-- The ten most frequent failure notes of audit failures; ties by first occurrence.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
p AS (SELECT * FROM t WHERE sheet = CASE WHEN EXISTS (SELECT 1 FROM t WHERE sheet = 'bimal değerleri')
                                         THEN 'bimal değerleri' ELSE 'Sayfa1' END),
f AS (SELECT * FROM p WHERE CASE
        WHEN EXISTS (SELECT 1 FROM p WHERE marker_10 IS NOT NULL) THEN upper(regexp_replace(marker_10, '^\s+|\s+$', '', 'g')) = 'NOK'
        WHEN EXISTS (SELECT 1 FROM p WHERE marker_11 IS NOT NULL) THEN upper(regexp_replace(marker_11, '^\s+|\s+$', '', 'g')) = 'NOK'
        ELSE audit_verdict = 'NOK' END),
r AS (SELECT lower(regexp_replace(note, '^\s+|\s+$', '', 'g')) AS reason, count(*) AS n, min(test_id) AS first_id
      FROM f WHERE note IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, first_id))::INTEGER AS rank, reason, n
FROM r ORDER BY n DESC, first_id LIMIT 10
