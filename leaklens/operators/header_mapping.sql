-- Canonical field of every header cell (row 0), first matching rule wins.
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
