-- uses: limit_changes_by_instrument
WITH ordered AS (
    SELECT *, lead(rev_timestamp) OVER history AS next_start
    FROM limit_changes_by_instrument
    WINDOW history AS (PARTITION BY user_id ORDER BY rev_timestamp, seq, instrument_id NULLS FIRST)
), ended AS (
    SELECT *, if(origin = 'legacy', end_timestamp,
                 coalesce(next_start - INTERVAL 1 MICROSECOND, TIMESTAMP '2100-01-01')) AS own_end
    FROM ordered
)
SELECT user_id, instrument_id, seq, rev_timestamp, least(own_end, next_start) AS end_timestamp, enabled,
       if(enabled = 1 AND max_amount_cents IS NOT NULL, max_amount_cents, 0) / 100 AS limit_amount
FROM ended
WHERE own_end >= rev_timestamp
