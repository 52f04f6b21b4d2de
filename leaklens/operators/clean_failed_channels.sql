-- Failed-channel list of every data row from the detected column, column 17 filling an empty list.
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
det AS (
WITH hm2 AS (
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
cells AS (
  SELECT c.workbook, c.sheet, c.col_index, c.row_index, regexp_replace(c.text, '^\s+|\s+$', '', 'g') AS t, hm.field
  FROM sheet_cells c LEFT JOIN hm2 AS hm USING (workbook, sheet, col_index)
  WHERE c.row_index > 0 AND regexp_replace(c.text, '^\s+|\s+$', '', 'g') <> ''
    AND (hm.field IS NULL OR hm.field IN ('unlabelled', 'verdict_extra', 'verdict'))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY workbook, sheet, col_index ORDER BY row_index) AS rn FROM cells),
cols AS (
  SELECT workbook, sheet, col_index, count(*) AS filled,
         bool_or(rn <= 20 AND (regexp_full_match(t, '[1-4]') OR (contains(t, ',') AND list_has_any(
             list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), ['1', '2', '3', '4']))))
           AS qualifies
  FROM ranked GROUP BY workbook, sheet, col_index),
pick AS (SELECT *, row_number() OVER (PARTITION BY workbook, sheet ORDER BY (col_index = 10) DESC, filled DESC, col_index) AS rk
         FROM cols WHERE qualifies)
SELECT workbook, sheet, col_index::INTEGER AS col_index FROM pick WHERE rk = 1
),
lt AS (
  SELECT j.workbook, j.sheet, j.row_index, max(j.text) AS list_text
  FROM j JOIN det ON det.workbook = j.workbook AND det.sheet = j.sheet AND det.col_index = j.col_index
  GROUP BY j.workbook, j.sheet, j.row_index),
p AS (
  SELECT r.workbook, r.sheet, r.row_index, r.col_17, (CASE WHEN lt.list_text IS NULL THEN []::INTEGER[] ELSE list_transform(list_filter(list_transform(
        CASE WHEN contains(lt.list_text, ',') THEN string_split(lt.list_text, ',')
             ELSE string_split_regex(regexp_replace(lt.list_text, '^\s+|\s+$', '', 'g'), '\s+') END,
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: regexp_full_match(x, '[0-9]+')),
        lambda x: TRY_CAST(x AS INTEGER)) END) AS main
  FROM rows r LEFT JOIN lt USING (workbook, sheet, row_index))
SELECT workbook, sheet, row_index,
       list_filter(CASE WHEN len(main) = 0 AND col_17 IS NOT NULL THEN (CASE WHEN col_17 IS NULL THEN []::INTEGER[] ELSE list_transform(list_filter(list_transform(
        CASE WHEN contains(col_17, ',') THEN string_split(col_17, ',')
             ELSE string_split_regex(regexp_replace(col_17, '^\s+|\s+$', '', 'g'), '\s+') END,
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: regexp_full_match(x, '[0-9]+')),
        lambda x: TRY_CAST(x AS INTEGER)) END) ELSE main END,
                   lambda x: x IS NOT NULL) AS failed_channels
FROM p
