-- uses: limit_steps
SELECT date_trunc('month', rev_timestamp)::DATE AS month_start,
       CASE WHEN was = 0 THEN 'opened' WHEN limit_amount = 0 THEN 'withdrawn'
            WHEN limit_amount > was THEN 'increased' ELSE 'cut' END AS change_type,
       count(*) AS change_count, count(DISTINCT user_id) AS user_count,
       sum(limit_amount::DECIMAL(28,2) - was::DECIMAL(28,2))::DECIMAL(28,2) AS net_change
FROM (SELECT *, coalesce(limit_before, 0) AS was FROM limit_steps)
WHERE limit_amount <> was
GROUP BY ALL
