-- uses: daily_positions
SELECT position_date, count(*) AS user_count,
       sum(granted)::DECIMAL(28,2) AS total_limit, sum(owed)::DECIMAL(28,2) AS drawn,
       sum(if(granted > owed, granted - owed, 0))::DECIMAL(28,2) AS undrawn,
       sum(if(owed > granted, owed - granted, 0))::DECIMAL(28,2) AS over_limit
FROM (
    SELECT position_date, if(od_enabled_flag = 1, coalesce(max_amount_cents, 0), 0) * 0.01 AS granted,
           if(outstanding_balance_eur > 0, outstanding_balance_eur, 0) AS owed
    FROM daily_positions
)
GROUP BY ALL
