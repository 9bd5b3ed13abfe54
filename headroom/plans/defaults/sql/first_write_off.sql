-- uses: overdraft_write_offs, credit_write_offs
SELECT user_id, min(write_off_dt)::DATE AS write_off_date
FROM (
    SELECT user_id, write_off_dt FROM overdraft_write_offs JOIN bank_users USING (user_id) WHERE closed_at IS NOT NULL
    UNION ALL
    SELECT user_id, write_off_dt FROM credit_write_offs
)
GROUP BY ALL
