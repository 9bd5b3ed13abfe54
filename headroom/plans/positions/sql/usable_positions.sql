-- The positions that have a utilization, with both amounts in cents.
-- uses: daily_positions
SELECT user_id, position_date, max_amount_cents AS granted, (outstanding_balance_eur * 100)::BIGINT AS owed
FROM daily_positions
WHERE od_enabled_flag = 1 AND max_amount_cents > 0 AND outstanding_balance_eur IS NOT NULL
