-- uses: defaulted_users
SELECT *, user_count / sum(user_count) OVER (PARTITION BY month_start) AS month_share,
       (sum(user_count) OVER (PARTITION BY default_reason ORDER BY month_start))::BIGINT AS running_count
FROM (
    SELECT date_trunc('month', default_date)::DATE AS month_start, default_reason, count(*) AS user_count
    FROM defaulted_users
    GROUP BY ALL
)
