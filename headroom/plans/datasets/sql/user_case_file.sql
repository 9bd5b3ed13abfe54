-- uses: enabled_limits, daily_positions, default_snapshot, conversion_dataset
WITH dates AS (
    SELECT * FROM (SELECT * EXCLUDE (default_date, internal_default_date, default_reason) FROM default_snapshot)
    UNPIVOT (day FOR event IN (COLUMNS('_date$')))
), entries AS (
    SELECT user_id, rev_timestamp AS event_time, 'limit' AS event, limit_amount AS amount FROM enabled_limits
    UNION SELECT user_id, position_date, 'balance', outstanding_balance_eur FROM daily_positions
    UNION SELECT user_id, day, event, NULL FROM dates
    UNION SELECT user_id, default_date, 'default', NULL FROM default_snapshot
    UNION SELECT user_id, reference_date, 'reference_limit', limit_amount FROM conversion_dataset
    UNION SELECT user_id, reference_date, 'reference_balance', balance FROM conversion_dataset
    UNION SELECT user_id, default_date, 'ead', ead FROM conversion_dataset
    UNION SELECT user_id, default_date, 'conversion_factor', conversion_factor FROM conversion_dataset
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY event_time, event, amount NULLS FIRST))::INT AS entry_no,
       event_time, event, amount
FROM entries
WHERE user_id IN (SELECT user_id FROM bank_users WHERE is_watched)
