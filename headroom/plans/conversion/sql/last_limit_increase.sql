-- uses: limit_steps, defaulted_users
SELECT user_id, max(rev_timestamp) AS increase_date
FROM limit_steps
JOIN defaulted_users USING (user_id)
WHERE limit_amount > limit_before AND rev_timestamp BETWEEN default_date - 365 AND default_date
GROUP BY ALL
