-- uses: reference_dates, enabled_limits, daily_positions
SELECT DISTINCT r.user_id, reference_date, rev_timestamp,
       if(limit_amount <> 0, limit_amount, ifnull(max_amount_cents, 0) / 100) AS limit_amount,
       ifnull(outstanding_balance_eur, 0)::DOUBLE AS balance
FROM reference_dates r
JOIN enabled_limits USING (user_id)
LEFT JOIN daily_positions p ON p.user_id = r.user_id AND position_date = reference_date::DATE AND od_enabled_flag = 1
WHERE reference_date BETWEEN rev_timestamp AND end_timestamp
