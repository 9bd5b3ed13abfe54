-- Every interval with the limit of the one before it.
-- uses: enabled_limits
SELECT *, lag(limit_amount) OVER (PARTITION BY user_id ORDER BY rev_timestamp, seq) AS limit_before
FROM enabled_limits
