-- One row per request id: copies and validity (readings NaN or outside [0, 10] are invalid).
SELECT request_id, count(*) AS copies,
       bool_and((p1 IS NULL OR (NOT isnan(p1) AND p1 BETWEEN 0 AND 10)) AND
                (p2 IS NULL OR (NOT isnan(p2) AND p2 BETWEEN 0 AND 10)) AND
                (p3 IS NULL OR (NOT isnan(p3) AND p3 BETWEEN 0 AND 10)) AND
                (p4 IS NULL OR (NOT isnan(p4) AND p4 BETWEEN 0 AND 10))) AS valid,
       CASE WHEN NOT bool_and((p1 IS NULL OR (NOT isnan(p1) AND p1 BETWEEN 0 AND 10)) AND
                (p2 IS NULL OR (NOT isnan(p2) AND p2 BETWEEN 0 AND 10)) AND
                (p3 IS NULL OR (NOT isnan(p3) AND p3 BETWEEN 0 AND 10)) AND
                (p4 IS NULL OR (NOT isnan(p4) AND p4 BETWEEN 0 AND 10))) THEN 'out_of_range' END AS reason
FROM score_requests GROUP BY request_id
