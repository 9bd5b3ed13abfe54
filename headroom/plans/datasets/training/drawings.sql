-- On how many days of the year before default a user was overdrawn, and by how much at most.
-- Snapshots shrink to one row per user and day before the join, so that the pooled user cannot crowd one task.
WITH drawn AS (
    SELECT user_id, date(end_time) AS day, max(outstanding_balance_eur) AS balance
    FROM daily_overdraft
    WHERE timeframe = 'day' AND outstanding_balance_eur > 0
    GROUP BY user_id, date(end_time)
)
SELECT user_id, count(*) AS drawn_days, max(balance) AS peak_balance
FROM drawn JOIN (SELECT DISTINCT user_id, default_date FROM default_snapshot) USING (user_id)
WHERE datediff(default_date, day) BETWEEN 1 AND 365
GROUP BY user_id
