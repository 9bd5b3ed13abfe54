-- uses: daily_positions
WITH above AS (
    SELECT user_id, position_date, outstanding_balance_eur - max_amount_cents * 0.01 AS excess,
           position_date - (row_number() OVER (PARTITION BY user_id ORDER BY position_date))::INT AS run
    FROM daily_positions
    WHERE excess > 0
)
SELECT user_id, min(position_date) AS spell_start, max(position_date) AS spell_end, count(*)::INT AS spell_days,
       max(excess)::DECIMAL(18,2) AS peak_excess,
       first(position_date ORDER BY excess DESC, position_date) AS peak_date
FROM above
GROUP BY user_id, run
