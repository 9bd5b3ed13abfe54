-- uses: conversion_dataset, inference_dataset, daily_positions, days_past_due, action_log_unified
WITH observed AS (
    SELECT 'training' AS run_mode, user_id, reference_date::DATE AS observed_on FROM conversion_dataset
    UNION ALL SELECT 'inference', user_id, DATE '2024-09-30' FROM inference_dataset
), drawn AS (
    SELECT run_mode, user_id, observed_on - position_date <= 90 AS is_recent,
           (outstanding_balance_eur * 100)::BIGINT AS owed, max_amount_cents AS granted
    FROM observed JOIN daily_positions USING (user_id)
    WHERE observed_on - position_date BETWEEN 1 AND 365 AND od_enabled_flag = 1 AND granted > 0 AND owed IS NOT NULL
), used AS (
    SELECT run_mode, user_id, sum(owed) FILTER (is_recent) / sum(granted) FILTER (is_recent) AS avg_utilization_3m,
           sum(owed) / sum(granted) AS avg_utilization_12m, count(*) FILTER (owed > granted) AS over_days
    FROM drawn GROUP BY ALL
), late AS (
    SELECT run_mode, user_id, count(DISTINCT arrears_date) AS late_days, max(dpd) AS worst
    FROM observed JOIN days_past_due USING (user_id)
    WHERE observed_on - arrears_date BETWEEN 1 AND 365 GROUP BY ALL
), dunned AS (
    SELECT run_mode, user_id, count(DISTINCT dunning_process_id) AS processes
    FROM observed JOIN action_log_unified USING (user_id)
    WHERE observed_on - created_at::DATE BETWEEN 1 AND 365 GROUP BY ALL
), rated AS (
    SELECT run_mode, user_id, last(rating ORDER BY requested_on, log_id) AS rating
    FROM observed JOIN bureau_log USING (user_id)
    WHERE kind = 'score' AND regexp_full_match(bureau_log.rating, '[A-P]') AND requested_on < observed_on GROUP BY ALL
)
SELECT run_mode, user_id, observed_on, avg_utilization_3m, avg_utilization_12m,
       ifnull(over_days, 0)::INT AS over_limit_days, ifnull(late_days, 0)::INT AS arrears_days,
       ifnull(worst, 0)::INT AS max_dpd, ifnull(processes, 0) AS dunning_processes, rating
FROM observed
LEFT JOIN used USING (run_mode, user_id)
LEFT JOIN late USING (run_mode, user_id)
LEFT JOIN dunned USING (run_mode, user_id)
LEFT JOIN rated USING (run_mode, user_id)
