-- uses: trigger_windows
SELECT user_id, min(created)::DATE AS notice_date
FROM collection_log
JOIN code_book USING (code_id)
JOIN trigger_windows USING (user_id)
JOIN bank_users USING (user_id)
WHERE feed = 'notice' AND kind = 'template' AND is_eligible
  AND code_name = 'TRANSACTION_BASED_INSTALMENT_LOAN_COLLECTION_PROCESS_ACTION_FOUR'
  AND created::DATE BETWEEN greatest(since, DATE '2020-11-29') AND until
GROUP BY ALL
