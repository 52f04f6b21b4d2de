-- Audit verdicts of audit-sheet rows after the NOK-marker rule.
WITH hm AS (
WITH h AS (
  SELECT workbook, sheet, col_index, text AS header,
         replace(lower(regexp_replace(translate(regexp_replace(text, '^\s+|\s+$', '', 'g'),
                 'ıİýğĞð�üÜşŞþöÖçÇ', 'iiigggguusssoocc'), '[^\pL\pN_\s]', '', 'g')), ' ', '_') AS k
  FROM sheet_cells WHERE row_index = 0),
r AS (
  SELECT *, CASE
      WHEN k = '' OR contains(k, 'unnamed') THEN 'unlabelled'
      WHEN contains(k, 'sira') AND contains(k, 'no') THEN 'serial_no'
      WHEN contains(k, 'tarih') THEN 'tested_at'
      WHEN contains(k, 'vardiya') THEN 'shift'
      WHEN contains(k, 'order') THEN 'order_no'
      WHEN contains(k, 'test') AND contains(k, 'ok') THEN 'verdict'
      WHEN contains(k, 'bimal') AND contains(k, 'ok') THEN 'audit_verdict'
      WHEN contains(k, 'aciklama') OR contains(k, 'description') THEN 'note'
      WHEN contains(k, 'deger') OR contains(k, 'value') THEN 'reading'
      ELSE 'unlabelled' END AS kind
  FROM h),
c AS (
  SELECT *,
    coalesce(sum(CASE WHEN kind = 'reading' THEN 1 ELSE 0 END) OVER (
      PARTITION BY workbook, sheet ORDER BY col_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS readings_left,
    coalesce(sum(CASE WHEN kind = 'verdict' THEN 1 ELSE 0 END) OVER (
      PARTITION BY workbook, sheet ORDER BY col_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS verdicts_left
  FROM r),
f AS (
  SELECT workbook, sheet, col_index, header, CASE
      WHEN kind = 'reading' THEN CASE
        WHEN coalesce(CASE WHEN contains(k, '1') THEN 1 WHEN contains(k, '2') THEN 2 WHEN contains(k, '3') THEN 3
                           WHEN contains(k, '4') THEN 4 END, readings_left + 1) <= 4
        THEN 'p' || coalesce(CASE WHEN contains(k, '1') THEN 1 WHEN contains(k, '2') THEN 2 WHEN contains(k, '3') THEN 3
                                  WHEN contains(k, '4') THEN 4 END, readings_left + 1)::VARCHAR
        ELSE 'unlabelled' END
      WHEN kind = 'verdict' AND verdicts_left > 0 THEN 'verdict_extra'
      ELSE kind END AS field
  FROM c)
SELECT workbook, sheet, col_index, header,
       CASE WHEN field NOT IN ('unlabelled', 'verdict_extra')
                 AND row_number() OVER (PARTITION BY workbook, sheet, field ORDER BY col_index) > 1
            THEN 'unlabelled' ELSE field END AS field
FROM f
),
j AS (SELECT c.*, hm.field FROM sheet_cells c LEFT JOIN hm USING (workbook, sheet, col_index) WHERE c.row_index > 0),
rows AS (
  SELECT workbook, sheet, sheet_index, row_index,
    max(CASE WHEN field = 'serial_no' THEN text END) AS serial_no, max(CASE WHEN field = 'tested_at' THEN text END) AS tested_at,
    max(CASE WHEN field = 'shift' THEN text END) AS shift, max(CASE WHEN field = 'order_no' THEN text END) AS order_no,
    max(CASE WHEN field = 'verdict' THEN text END) AS verdict, max(CASE WHEN field = 'audit_verdict' THEN text END) AS audit_verdict,
    max(CASE WHEN field = 'note' THEN text END) AS note,
    max(CASE WHEN field = 'p1' THEN text END) AS p1, max(CASE WHEN field = 'p2' THEN text END) AS p2,
    max(CASE WHEN field = 'p3' THEN text END) AS p3, max(CASE WHEN field = 'p4' THEN text END) AS p4,
    max(CASE WHEN col_index = 10 THEN text END) AS col_10, max(CASE WHEN col_index = 11 THEN text END) AS col_11,
    max(CASE WHEN col_index = 17 THEN text END) AS col_17
  FROM j GROUP BY workbook, sheet, sheet_index, row_index
  HAVING bool_or(regexp_replace(text, '^\s+|\s+$', '', 'g') <> '')),
flags AS (
  SELECT workbook, sheet, bool_or(col_index = 10) AS has_col10 FROM sheet_cells GROUP BY workbook, sheet),
aud AS (SELECT workbook, sheet, bool_or(field = 'audit_verdict') AS has_audit FROM hm GROUP BY workbook, sheet),
k AS (SELECT r.*, f.has_col10, coalesce(a.has_audit, false) AS has_audit,
             upper(regexp_replace(r.audit_verdict, '^\s+|\s+$', '', 'g')) AS av
      FROM rows r JOIN flags f USING (workbook, sheet) LEFT JOIN aud a USING (workbook, sheet)
      WHERE contains(lower(r.sheet), 'bimal'))
SELECT workbook, sheet, row_index,
       CASE WHEN has_col10 THEN CASE WHEN coalesce(contains(upper(regexp_replace(col_10, '^\s+|\s+$', '', 'g')), 'NOK'), false)
                                     THEN 'NOK' ELSE 'OK' END
            WHEN NOT has_audit THEN 'OK'
            WHEN av IS NULL OR av = '' THEN NULL WHEN av IN ('OK', 'TAMAM') THEN 'OK'
            WHEN av IN ('NOK', 'HATA') THEN 'NOK' ELSE 'UNKNOWN' END AS audit_verdict
FROM k
