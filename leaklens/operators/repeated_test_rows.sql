-- Test ids stored on more than one row.
SELECT test_id, count(*) AS copies FROM leak_tests GROUP BY test_id HAVING count(*) > 1
