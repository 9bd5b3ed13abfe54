-- uses: conversion_dataset, anomaly_checks
-- variant: earlier_dataset = conversion_dataset cutoff=2024-10-03
-- variant: earlier_checks = anomaly_checks cutoff=2024-10-03
WITH checked AS (
    SELECT 1 AS attempt_no, (SELECT count(*) FROM earlier_dataset) AS candidate_rows, * FROM earlier_checks
    UNION ALL SELECT unnest([2, 3]), (SELECT count(*) FROM conversion_dataset), * FROM anomaly_checks
), attempts AS (
    SELECT attempt_no, candidate_rows, sum(hit_count)::BIGINT AS blocking_hits,
           string_agg(check_name, ',' ORDER BY check_name) FILTER (hit_count > 0) AS failed_checks,
           blocking_hits = 0 AS released
    FROM checked
    WHERE check_name IN ('zero_limit', 'repeated_user')
       OR attempt_no = 2 AND check_name NOT IN ('loan_plan', 'not_paid_down', 'high_limit')
    GROUP BY attempt_no, candidate_rows
)
SELECT *, max(attempt_no) FILTER (released) OVER so_far AS visible_attempt,
       arg_max(candidate_rows, attempt_no) FILTER (released) OVER so_far AS visible_rows
FROM attempts
WINDOW so_far AS (ORDER BY attempt_no)
