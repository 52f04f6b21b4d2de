-- Largest absolute z over the channels (nulls as 0, population deviation).
WITH t AS (SELECT DISTINCT ON (test_id) test_id, coalesce(p1, 0.0) AS p1, coalesce(p2, 0.0) AS p2,
                  coalesce(p3, 0.0) AS p3, coalesce(p4, 0.0) AS p4 FROM leak_tests),
s AS (SELECT avg(p1) m1, stddev_pop(p1) s1, avg(p2) m2, stddev_pop(p2) s2,
             avg(p3) m3, stddev_pop(p3) s3, avg(p4) m4, stddev_pop(p4) s4 FROM t),
z AS (SELECT test_id, greatest(
        CASE WHEN s1 = 0 THEN 0.0 ELSE abs(p1 - m1) / s1 END, CASE WHEN s2 = 0 THEN 0.0 ELSE abs(p2 - m2) / s2 END,
        CASE WHEN s3 = 0 THEN 0.0 ELSE abs(p3 - m3) / s3 END, CASE WHEN s4 = 0 THEN 0.0 ELSE abs(p4 - m4) / s4 END)
        AS max_z FROM t, s)
SELECT test_id, max_z, max_z > 3 AS flag FROM z
