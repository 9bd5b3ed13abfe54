-- Every raw day snapshot with the limit, in cents, that the history has for its instant.
-- uses: enabled_limits
WITH booked AS (
    SELECT user_id, end_time, round(last(limit_amount ORDER BY rev_timestamp, seq) * 100)::BIGINT AS booked_cents
    FROM (SELECT DISTINCT user_id, end_time FROM daily_overdraft)
    JOIN enabled_limits USING (user_id)
    WHERE end_time BETWEEN rev_timestamp AND end_timestamp
    GROUP BY ALL
)
SELECT * FROM daily_overdraft LEFT JOIN booked USING (user_id, end_time) WHERE timeframe = 'day'
