-- Tests and decided yield per sheet and shift as typed; null shifts left out.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests)
SELECT sheet, shift, count(*) AS n,
       count(*) FILTER (WHERE verdict = 'OK') AS ok,
       count(*) FILTER (WHERE verdict = 'NOK') AS nok,
       CASE WHEN count(*) FILTER (WHERE verdict IN ('OK', 'NOK')) > 0
            THEN 100.0::DOUBLE * count(*) FILTER (WHERE verdict = 'OK')
                 / count(*) FILTER (WHERE verdict IN ('OK', 'NOK')) END AS yield_decided
FROM t WHERE shift IS NOT NULL GROUP BY sheet, shift
