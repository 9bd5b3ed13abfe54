-- uses: action_log_unified, dunning_stage_names
WITH processes AS (
    SELECT min(created_at::DATE) AS started,
           min(created_at::DATE) FILTER (stage = 'reminder') AS reminded,
           min(created_at::DATE) FILTER (stage = 'downgrade') AS downgraded,
           min(created_at::DATE) FILTER (stage = 'closure') AS closed
    FROM action_log_unified
    LEFT JOIN dunning_stage_names ON source = 'action' AND marker = action_name
    WHERE user_id IS NOT NULL AND dunning_process_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id, dunning_process_id
)
SELECT date_trunc('month', started)::DATE AS month_start, count(*) AS process_count,
       count(reminded) AS reminder_count, count(downgraded) AS downgrade_count, count(closed) AS closure_count,
       avg(closed - started) AS mean_days_to_closure
FROM processes
GROUP BY ALL
