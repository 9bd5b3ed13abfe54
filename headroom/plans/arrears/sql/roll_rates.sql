-- uses: days_past_due, originations, calendar_days
WITH buckets AS (
    SELECT user_id, arrears_date,
           CASE WHEN max(dpd) < 30 THEN '1-29' WHEN max(dpd) < 60 THEN '30-59'
                WHEN max(dpd) < 90 THEN '60-89' ELSE '90+' END AS bucket
    FROM days_past_due
    GROUP BY user_id, arrears_date
), observed AS (
    SELECT DISTINCT user_id, day AS month_end
    FROM originations
    JOIN calendar_days ON day >= creation_date::DATE
    WHERE day = last_day(day) AND day <= DATE '2025-11-30'
), moves AS (
    SELECT month_end, coalesce(a.bucket, 'current') AS from_bucket, coalesce(b.bucket, 'current') AS to_bucket,
           count(*) AS user_count
    FROM observed o
    LEFT JOIN buckets a ON a.user_id = o.user_id AND a.arrears_date = month_end
    LEFT JOIN buckets b ON b.user_id = o.user_id AND b.arrears_date = last_day(month_end + 1)
    GROUP BY ALL
)
SELECT *, user_count / sum(user_count) OVER (PARTITION BY month_end, from_bucket) AS roll_rate FROM moves
