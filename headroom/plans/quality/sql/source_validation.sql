WITH checked (table_name, content, no_owner, since, until) AS (
    SELECT 'limit_history', to_json(t), user_id IS NULL, created, created FROM limit_history t
    UNION ALL
    SELECT 'limit_history_legacy', to_json(t), user_created IS NULL, rev_timestamp, end_timestamp
    FROM limit_history_legacy t
    UNION ALL
    SELECT 'daily_overdraft', to_json(t), user_id IS NULL, end_time, end_time FROM daily_overdraft t
    UNION ALL
    SELECT 'collection_log', to_json(t), coalesce(user_id, account_id) IS NULL, created, created FROM collection_log t
    UNION ALL
    SELECT 'arrears', to_json(t), user_id IS NULL, start_in_arrears, end_in_arrears FROM arrears t
    UNION ALL
    SELECT 'loan_history', to_json(t), user_id IS NULL, rev_timestamp, end_timestamp FROM loan_history t
    UNION ALL
    SELECT 'ledger_txn', to_json(t), coalesce(user_id, parent_account_key) IS NULL, entry_date, entry_date
    FROM ledger_txn t
    UNION ALL
    SELECT 'bureau_log', to_json(t), user_id IS NULL, requested_on, requested_on FROM bureau_log t
)
SELECT table_name, count(content) AS total_rows, count(content) - count(DISTINCT content) AS repeated_rows,
       count(*) FILTER (no_owner) AS no_owner,
       count(content) FILTER (since IS NULL OR until IS NULL) AS no_time,
       count(*) FILTER (until < since) AS inverted,
       count(content) FILTER (no_owner OR (since <= until) IS NOT TRUE) AS bad_rows
FROM unnest([
    'limit_history', 'limit_history_legacy', 'daily_overdraft', 'collection_log', 'arrears', 'loan_history',
    'ledger_txn', 'bureau_log'
]) AS names (table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
