-- uses: user_accounts
SELECT user_id, created AS created_at, dunning_process_id, code_name AS action_name, 1 AS log_version
FROM collection_log
JOIN code_book USING (code_id)
WHERE feed = 'action' AND kind = 'action'
UNION ALL
SELECT DISTINCT account.user_id, created::DATE::TIMESTAMP, dunning_process_id, replace(step.code_name, ' ', '_'), 2
FROM collection_log
JOIN code_book task USING (code_id)
JOIN code_book step ON step.code_id = task.parent_id
JOIN user_accounts account USING (account_id)
WHERE feed = 'action_v2' AND task.kind = 'task' AND step.kind = 'step'
