-- Audit-failure notes by first matching category, with shares and examples.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
p AS (SELECT * FROM t WHERE sheet = CASE WHEN EXISTS (SELECT 1 FROM t WHERE sheet = 'bimal değerleri')
                                         THEN 'bimal değerleri' ELSE 'Sayfa1' END),
f AS (SELECT * FROM p WHERE note IS NOT NULL AND CASE
        WHEN EXISTS (SELECT 1 FROM p WHERE marker_10 IS NOT NULL) THEN upper(regexp_replace(marker_10, '^\s+|\s+$', '', 'g')) = 'NOK'
        WHEN EXISTS (SELECT 1 FROM p WHERE marker_11 IS NOT NULL) THEN upper(regexp_replace(marker_11, '^\s+|\s+$', '', 'g')) = 'NOK'
        ELSE audit_verdict = 'NOK' END),
c AS (SELECT test_id, note, CASE
        WHEN contains(k, 'hareket') THEN 'motion'
        WHEN contains(k, 'kaçak') OR contains(k, 'kacak') THEN 'leak'
        WHEN contains(k, 'yazılım') OR contains(k, 'yazilim') THEN 'software'
        WHEN contains(k, 'basınç') OR contains(k, 'basinc') OR contains(k, 'tbv') THEN 'pressure'
        WHEN contains(k, 'yağlama') OR contains(k, 'yaglama') THEN 'lubrication'
        ELSE 'other' END AS category
      FROM (SELECT *, lower(regexp_replace(note, '^\s+|\s+$', '', 'g')) AS k FROM f)),
e AS (SELECT category, list_sort(list_distinct(list(note))) AS examples FROM
        (SELECT *, row_number() OVER (PARTITION BY category ORDER BY test_id) AS rn FROM c) WHERE rn <= 3 GROUP BY 1)
SELECT category, count(*) AS n, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM c) AS pct, any_value(e.examples) AS examples
FROM c JOIN e USING (category) GROUP BY category
