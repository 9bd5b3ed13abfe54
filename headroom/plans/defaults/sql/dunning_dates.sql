-- uses: trigger_windows, action_log_unified, dunning_stage_names
WITH marks AS (
    SELECT user_id, 'status' AS source, status AS marker, created::DATE AS day FROM collection_log WHERE feed = 'status'
    UNION ALL
    SELECT user_id, 'action', action_name, created_at::DATE FROM action_log_unified
)
SELECT user_id,
       min(day) FILTER (stage = 'reminder') AS dunning_second_reminder_date,
       min(day) FILTER (stage = 'downgrade') AS dunning_downgrade_date,
       min(day) FILTER (stage = 'closure') AS dunning_closure_date
FROM marks
JOIN dunning_stage_names USING (source, marker)
JOIN trigger_windows USING (user_id)
WHERE day BETWEEN since AND until
GROUP BY ALL
