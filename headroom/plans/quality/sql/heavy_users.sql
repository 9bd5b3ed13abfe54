WITH owned (table_name, user_id) AS (
    SELECT 'daily_overdraft', user_id FROM daily_overdraft
    UNION ALL SELECT 'limit_history', user_id FROM limit_history
    UNION ALL SELECT 'collection_log', user_id FROM collection_log
    UNION ALL SELECT 'bureau_log', user_id FROM bureau_log
    UNION ALL SELECT 'arrears', user_id FROM arrears
)
SELECT table_name, user_id, (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS total_rows,
       count(*) AS estimated_rows
FROM owned
WHERE user_id IS NOT NULL
GROUP BY table_name, user_id
QUALIFY 200 * estimated_rows >= total_rows
