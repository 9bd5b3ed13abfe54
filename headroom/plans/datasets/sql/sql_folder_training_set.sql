-- uses: defaulted_users
WITH drawings AS (
    SELECT user_id, count(DISTINCT end_time::DATE) AS drawn_days, max(outstanding_balance_eur) AS peak_balance
    FROM defaulted_users JOIN daily_overdraft USING (user_id)
    WHERE timeframe = 'day' AND outstanding_balance_eur > 0 AND default_date - end_time::DATE BETWEEN 1 AND 365
    GROUP BY ALL
), loans AS (
    SELECT user_id, count(DISTINCT encoded_key) AS loan_count,
           count(DISTINCT if(account_state = 'ACTIVE_IN_ARREARS', encoded_key, NULL)) AS overdue_loans
    FROM defaulted_users JOIN loan_history USING (user_id)
    WHERE rev_timestamp <= default_date AND default_date <= end_timestamp
    GROUP BY ALL
)
SELECT user_id, default_date, default_reason, drawn_days, peak_balance, loan_count, overdue_loans
FROM defaulted_users LEFT JOIN drawings USING (user_id) LEFT JOIN loans USING (user_id)
