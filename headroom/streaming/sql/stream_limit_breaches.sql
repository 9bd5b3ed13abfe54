-- uses: booked_snapshots
SELECT DISTINCT user_id, end_time::DATE AS breach_date
FROM booked_snapshots
WHERE outstanding_balance_eur > booked_cents * 0.01
