-- uses: calendar_days
SELECT user_id, encoded_key, count(*) AS doubled_days, min(day) AS first_day, max(day) AS last_day,
       max(revisions) AS max_revisions
FROM (
    SELECT user_id, encoded_key, day, count(*) AS revisions
    FROM loan_history
    JOIN calendar_days ON rev_timestamp <= opens AND opens <= end_timestamp
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
WHERE revisions > 1
GROUP BY ALL
