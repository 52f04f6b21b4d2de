-- Every data cell of a column mapped to pN, parsed into value, interval and range flag in bar.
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
d AS (
  SELECT c.workbook, c.sheet, c.row_index, substr(hm.field, 2, 1)::INTEGER AS channel, c.text,
         replace(regexp_replace(c.text, '^\s+|\s+$', '', 'g'), ',', '.') AS t
  FROM sheet_cells c JOIN hm USING (workbook, sheet, col_index)
  WHERE c.row_index > 0 AND hm.field IN ('p1', 'p2', 'p3', 'p4')),
s AS (
  SELECT *, CASE WHEN length(t) > 20 THEN
              CASE WHEN strpos(t, '0.') > 1 THEN substr(t, 1, strpos(t, '0.') - 1) ELSE substr(t, 1, 20) END
            ELSE t END AS s FROM d),
p AS (
  SELECT *, regexp_matches(s, '^([+-]?\d+(?:\.\d+)?)\s*[-–]\s*([+-]?\d+(?:\.\d+)?)') AS rng,
         TRY_CAST(regexp_extract(s, '^([+-]?\d+(?:\.\d+)?)\s*[-–]\s*([+-]?\d+(?:\.\d+)?)', 1) AS DOUBLE) AS a,
         TRY_CAST(regexp_extract(s, '^([+-]?\d+(?:\.\d+)?)\s*[-–]\s*([+-]?\d+(?:\.\d+)?)', 2) AS DOUBLE) AS b,
         CASE WHEN regexp_full_match(s, '[+-]?\d+(?:\.\d+)?') THEN TRY_CAST(s AS DOUBLE) END AS one
  FROM s),
v AS (
  SELECT *,
    CASE WHEN rng THEN CASE WHEN b > 100 THEN a / 1000.0 ELSE a END
         ELSE CASE WHEN one > 100 THEN one / 1000.0 ELSE one END END AS lo,
    CASE WHEN rng THEN CASE WHEN b > 100 THEN b / 1000.0 ELSE b END
         ELSE CASE WHEN one > 100 THEN one / 1000.0 ELSE one END END AS hi
  FROM p),
w AS (SELECT *, CASE WHEN rng THEN (lo + hi) / 2.0 ELSE lo END AS val FROM v),
f AS (SELECT *, val IS NOT NULL AND NOT isnan(val) AND abs(val) < 'inf'::DOUBLE AS fin FROM w)
SELECT workbook, sheet, row_index, channel, text,
       CASE WHEN fin THEN val END AS value, CASE WHEN fin THEN lo END AS lo, CASE WHEN fin THEN hi END AS hi,
       coalesce(rng AND fin, false) AS is_range
FROM f
