-- uses: plan_loan_revisions, calendar_days
WITH debts AS (
    SELECT *, principal_balance + interest_balance + interest_from_arrears_balance + fees_balance + penalty_balance
                  AS debt
    FROM plan_loan_revisions
    WHERE user_id IS NOT NULL
)
SELECT user_id, day AS balance_date, sum(debt)::DECIMAL(18,2) AS outstanding_balance_eur
FROM debts
JOIN calendar_days ON rev_timestamp <= opens AND opens <= end_timestamp
GROUP BY ALL
