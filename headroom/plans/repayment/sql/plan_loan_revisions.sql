-- The revisions of loans that are repayment plans.
SELECT * FROM loan_history
WHERE loan_name IN (SELECT code_name FROM code_book WHERE kind = 'loan' AND product = 'repayment_plans')
