SELECT user_id, created AS increase_date,
       lag(cents) OVER (PARTITION BY user_id ORDER BY created) AS old_limit_cents, cents AS new_limit_cents
FROM (
    SELECT user_id, created, last(if(status = 'ENABLED', coalesce(amount_cents, 0), 0) ORDER BY seq) AS cents
    FROM limit_history
    WHERE user_id IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
)
QUALIFY new_limit_cents > old_limit_cents
