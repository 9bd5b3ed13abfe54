-- uses: usable_positions
SELECT user_id, position_date, owed / granted AS utilization,
       sum(owed) OVER one_month / sum(granted) OVER one_month AS utilization_30d,
       sum(owed) OVER three_months / sum(granted) OVER three_months AS utilization_90d,
       (count(*) OVER three_months)::INT AS days_seen_90d
FROM usable_positions
WINDOW one_month AS (PARTITION BY user_id ORDER BY position_date RANGE INTERVAL 29 DAYS PRECEDING),
       three_months AS (PARTITION BY user_id ORDER BY position_date RANGE INTERVAL 89 DAYS PRECEDING)
