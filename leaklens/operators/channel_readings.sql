-- One row per test and channel 1-4, null readings included.
WITH t AS (SELECT DISTINCT ON (test_id) * FROM leak_tests)
SELECT test_id, sheet, shift, tested_at, verdict, audit_verdict, failed_channels, 1 AS channel, p1 AS value, p1_lo AS lo, p1_hi AS hi, p1_is_range AS is_range FROM t
UNION ALL SELECT test_id, sheet, shift, tested_at, verdict, audit_verdict, failed_channels, 2, p2, p2_lo, p2_hi, p2_is_range FROM t
UNION ALL SELECT test_id, sheet, shift, tested_at, verdict, audit_verdict, failed_channels, 3, p3, p3_lo, p3_hi, p3_is_range FROM t
UNION ALL SELECT test_id, sheet, shift, tested_at, verdict, audit_verdict, failed_channels, 4, p4, p4_lo, p4_hi, p4_is_range FROM t
