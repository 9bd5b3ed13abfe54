-- uses: unified_limit_history
WITH ordered AS (
    SELECT *, lead(rev_timestamp) OVER history AS next_start, if(origin = 'primary', 100, 1) AS scale
    FROM unified_limit_history
    WINDOW history AS (PARTITION BY user_id ORDER BY rev_timestamp, seq)
), ended AS (
    SELECT *, if(origin = 'legacy', end_timestamp,
                 coalesce(next_start - INTERVAL 1 MICROSECOND, TIMESTAMP '2100-01-01')) AS own_end
    FROM ordered
)
SELECT user_id, rev_timestamp, least(own_end, next_start) AS end_timestamp, enabled,
       max_amount_cents * scale AS max_amount_cents,
       user_amount_cents * scale AS user_amount_cents,
       potential_amount_cents * scale AS potential_amount_cents
FROM ended
WHERE own_end >= rev_timestamp
