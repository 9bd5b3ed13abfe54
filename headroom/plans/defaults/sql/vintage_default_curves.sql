-- uses: originations, defaulted_users
WITH aged AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '$cutoff') + 1))::INT AS age_months
    FROM (
        SELECT DISTINCT user_id, date_trunc('month', creation_date)::DATE AS cohort_month
        FROM originations
        WHERE creation_date::DATE <= DATE '$cutoff'
    )
)
SELECT cohort_month, age_months, count(*) AS cohort_size,
       count(*) FILTER (date_diff('month', cohort_month, default_date) <= age_months) AS default_count,
       default_count / cohort_size AS default_rate
FROM aged
LEFT JOIN defaulted_users USING (user_id)
GROUP BY cohort_month, age_months
