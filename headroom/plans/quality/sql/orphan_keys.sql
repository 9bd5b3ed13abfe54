-- uses: user_accounts
WITH referring (table_name, column_name, key_value) AS (
    SELECT 'limit_history', 'user_id', user_id FROM limit_history
    UNION ALL SELECT 'daily_overdraft', 'user_id', user_id FROM daily_overdraft
    UNION ALL SELECT 'collection_log', 'user_id', user_id FROM collection_log
    UNION ALL SELECT 'arrears', 'user_id', user_id FROM arrears
    UNION ALL SELECT 'loan_history', 'user_id', user_id FROM loan_history
    UNION ALL SELECT 'ledger_txn', 'user_id', user_id FROM ledger_txn
    UNION ALL SELECT 'bureau_log', 'user_id', user_id FROM bureau_log
    UNION ALL SELECT 'collection_log', 'account_id', account_id FROM collection_log
    UNION ALL SELECT 'loan_history', 'account_holder_key', account_holder_key FROM loan_history
    UNION ALL SELECT 'loan_history', 'loan_name', loan_name FROM loan_history
    UNION ALL SELECT 'ledger_txn', 'parent_account_key', parent_account_key FROM ledger_txn
), known (column_name, key_value) AS (
    SELECT 'user_id', user_id FROM bank_users
    UNION ALL SELECT 'account_id', account_id FROM user_accounts
    UNION ALL SELECT 'account_holder_key', client_key FROM user_accounts
    UNION ALL SELECT 'loan_name', code_name FROM code_book WHERE kind = 'loan'
    UNION ALL SELECT 'parent_account_key', encoded_key FROM loan_history
)
SELECT table_name, column_name, key_value, count(*) AS row_count
FROM referring
ANTI JOIN known USING (column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
