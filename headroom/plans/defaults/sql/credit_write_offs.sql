-- uses: trigger_windows, user_accounts
WITH written_off AS (
    SELECT holder.user_id, loan.encoded_key, credit_product, max(entry_date) AS write_off_dt
    FROM loan_history loan
    JOIN code_book ON kind = 'loan' AND code_name = loan_name
    JOIN (VALUES ('consumer_credit', 'Credit'), ('installment_loans', 'TBIL'), ('repayment_plans', 'RP_PHASE2'))
        AS labels (product, credit_product) USING (product)
    JOIN user_accounts holder ON client_key = account_holder_key
    JOIN trigger_windows w ON w.user_id = holder.user_id
    JOIN ledger_txn ON parent_account_key = loan.encoded_key
    WHERE end_timestamp = TIMESTAMP '2100-01-01' AND account_state = 'CLOSED_WRITTEN_OFF'
      AND book = 'loan' AND txn_type = 'WRITE_OFF' AND reversal_transaction_key IS NULL
      AND entry_date BETWEEN since::TIMESTAMP AND until::TIMESTAMP
    GROUP BY ALL
)
SELECT user_id, encoded_key, credit_product,
       concat_ws('-', encoded_key[1:8], encoded_key[9:12], encoded_key[13:16], encoded_key[17:20], encoded_key[21:32])
           AS encoded_key_old_format,
       write_off_dt,
       write_off_closure.rp_phase_1_user, write_off_closure.suspicious_closure, write_off_closure.missing_closure_on,
       write_off_closure.closure_type AS main_account_closure_type,
       write_off_closure.write_off_dt AS main_account_write_off_dt
FROM written_off
JOIN bank_users USING (user_id)
