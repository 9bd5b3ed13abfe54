-- uses: enabled_limits, daily_positions, defaulted_users, originations
WITH in_force AS (
    SELECT DISTINCT ON (user_id) user_id, enabled, limit_amount AS booked
    FROM enabled_limits
    WHERE TIMESTAMP '2024-09-30 23:59:59.999999' BETWEEN rev_timestamp AND end_timestamp
    ORDER BY rev_timestamp DESC, seq DESC
), rated AS (
    SELECT user_id, last(rating ORDER BY requested_on, log_id) AS rating
    FROM bureau_log
    WHERE kind = 'score' AND regexp_full_match(rating, '[A-P]') AND requested_on < TIMESTAMP '2024-10-01'
    GROUP BY ALL
)
SELECT user_id, if(booked = 0, max_amount_cents / 100, booked) AS limit_amount,
       ifnull(outstanding_balance_eur, 0)::DOUBLE AS balance,
       round(balance * 100) / round(limit_amount * 100) AS avg_utilization_0m,
       (DATE '2024-09-30' - creation_date::DATE)::INT AS days_on_book, rating
FROM in_force
LEFT JOIN (SELECT * FROM daily_positions WHERE position_date = '2024-09-30' AND od_enabled_flag = 1) USING (user_id)
LEFT JOIN (SELECT DISTINCT user_id, creation_date FROM originations) USING (user_id)
LEFT JOIN rated USING (user_id)
WHERE enabled = 1 AND limit_amount > 0
  AND user_id NOT IN (SELECT user_id FROM defaulted_users WHERE default_date <= DATE '2024-09-30')
  AND user_id NOT IN (SELECT user_id FROM bank_users WHERE is_excluded)
