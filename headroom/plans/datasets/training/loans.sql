-- The loans that a user had when the day of their default began, and how many of them were overdue.
SELECT user_id,
       count(DISTINCT encoded_key) AS loan_count,
       count(DISTINCT encoded_key) FILTER (WHERE account_state = 'ACTIVE_IN_ARREARS') AS overdue_loans
FROM loan_history JOIN default_snapshot USING (user_id)
WHERE CAST(default_date AS TIMESTAMP_NTZ) BETWEEN rev_timestamp AND end_timestamp
GROUP BY user_id
