-- uses: unified_limit_history, user_accounts
SELECT user_id, if(account_type = 'CURRENT_ACCOUNT', encoded_key, NULL) AS instrument_id,
       origin, seq, rev_timestamp, end_timestamp, enabled, max_amount_cents
FROM unified_limit_history
LEFT JOIN user_accounts USING (user_id)
