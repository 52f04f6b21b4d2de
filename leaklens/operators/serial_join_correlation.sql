-- Pass-flag correlation of line and audit results paired by (workbook, serial_no), many-to-many.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests),
p AS (SELECT * FROM t WHERE sheet = CASE WHEN EXISTS (SELECT 1 FROM t WHERE sheet = 'bimal değerleri')
                                         THEN 'bimal değerleri' ELSE 'Sayfa1' END),
pairs AS (
  SELECT (l.verdict = 'OK')::INTEGER AS x, (a.audit_verdict = 'OK')::INTEGER AS y
  FROM t l JOIN p a ON l.workbook = a.workbook AND l.serial_no = a.serial_no
  WHERE l.serial_no IS NOT NULL AND a.audit_verdict IS NOT NULL),
s AS (SELECT count(*)::DOUBLE AS m, coalesce(sum(x), 0)::DOUBLE AS sx, coalesce(sum(y), 0)::DOUBLE AS sy,
             coalesce(sum(x * y), 0)::DOUBLE AS sxy FROM pairs),
r AS (SELECT m, sx, sy, CASE WHEN m > 0 AND m * sx - sx * sx > 0 AND m * sy - sy * sy > 0
                             THEN (m * sxy - sx * sy) / sqrt((m * sx - sx * sx) * (m * sy - sy * sy)) END AS r FROM s)
SELECT m::BIGINT AS matches, sx::BIGINT AS line_ok, sy::BIGINT AS audit_ok, r, r * r AS r2 FROM r
