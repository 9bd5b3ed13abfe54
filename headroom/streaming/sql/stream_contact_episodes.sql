-- uses: user_accounts
WITH contacts AS (
    SELECT user_id, log_id, created FROM collection_log WHERE feed = 'action'
    UNION
    SELECT account.user_id, log_id, created
    FROM collection_log JOIN user_accounts account USING (account_id) WHERE feed = 'action_v2'
), marked AS (
    SELECT *, if(created <= lag(created) OVER in_order + INTERVAL 720 HOURS, 0, 1) AS opens
    FROM contacts
    WHERE user_id IS NOT NULL AND created IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created)
)
SELECT user_id, min(created) AS first_at, max(created) AS last_at, count(*) AS event_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY created) AS episode FROM marked)
GROUP BY user_id, episode
