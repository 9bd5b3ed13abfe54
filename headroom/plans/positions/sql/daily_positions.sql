SELECT DISTINCT ON (user_id, position_date)
       user_id, end_time::DATE AS position_date, od_enabled_flag, max_amount_cents, outstanding_balance_eur, loaded_at
FROM daily_overdraft
WHERE timeframe = 'day'
ORDER BY loaded_at DESC, outstanding_balance_eur DESC NULLS LAST, max_amount_cents DESC NULLS LAST,
         od_enabled_flag DESC NULLS LAST
