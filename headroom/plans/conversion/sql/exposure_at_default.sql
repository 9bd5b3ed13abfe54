-- uses: reference_dates, daily_positions, plan_balances
WITH debts AS (
    SELECT user_id, position_date AS default_date, outstanding_balance_eur AS owed, false AS on_loan, 0 AS days_old
    FROM daily_positions
    UNION ALL SELECT user_id, position_date + 1, outstanding_balance_eur, false, 1 FROM daily_positions
    UNION ALL SELECT user_id, balance_date, outstanding_balance_eur, true, 0 FROM plan_balances
)
SELECT user_id, product, default_date,
       ifnull(first(owed ORDER BY days_old) FILTER (owed IS NOT NULL), 0)::DOUBLE AS ead
FROM (SELECT *, product IN ('RP_1', 'RP_2') AS on_loan FROM reference_dates)
LEFT JOIN debts USING (user_id, default_date, on_loan)
GROUP BY ALL
