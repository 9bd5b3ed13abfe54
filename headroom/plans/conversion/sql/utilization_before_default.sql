-- uses: defaulted_users, usable_positions
SELECT default_reason, (default_date - position_date)::INT AS days_before, count(*) AS user_count,
       sum(owed) / sum(granted) AS utilization,
       count(*) FILTER (owed >= 0.95 * granted) AS near_limit_count
FROM usable_positions
JOIN defaulted_users USING (user_id)
WHERE position_date BETWEEN default_date - 365 AND default_date
GROUP BY ALL
