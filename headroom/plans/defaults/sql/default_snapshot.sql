-- uses: originations, trigger_events
WITH per_user AS (
    SELECT user_id,
           min(day) FILTER (priority = 1) AS dunning_second_reminder_date,
           min(day) FILTER (priority = 2) AS dunning_downgrade_date,
           min(day) FILTER (priority = 3) AS dunning_closure_date,
           min(day) FILTER (priority = 4) AS write_off_date,
           min(day) FILTER (priority = 5) AS dpd_90_date,
           min(day) FILTER (priority = 6) AS insolvency_date,
           min(day) FILTER (priority = 7) AS notice_date,
           min(day) FILTER (priority = 8) AS bureau1_date,
           min(day) FILTER (priority = 9) AS bureau2_date,
           min(day) FILTER (priority <= 7) AS internal_default_date,
           first(day ORDER BY priority > 7, day, priority) AS default_date,
           first(reason ORDER BY priority > 7, day, priority) AS default_reason
    FROM trigger_events
    GROUP BY user_id
)
SELECT per_user.* FROM per_user JOIN originations USING (user_id)
