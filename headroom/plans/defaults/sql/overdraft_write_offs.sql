-- uses: trigger_windows
SELECT user_id,
       coalesce(min(closure_type) FILTER (closure_type IN ('AML', 'DUNNING')), 'OTHER') AS closure_type,
       max(entry_date) AS write_off_dt, (-sum(eur_value))::DECIMAL(18,2) AS net_value
FROM ledger_txn
JOIN trigger_windows USING (user_id)
WHERE book = 'overdraft' AND entry_date::DATE BETWEEN since AND until
GROUP BY user_id
HAVING sum(eur_value) > 0
