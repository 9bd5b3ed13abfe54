-- uses: booked_snapshots
SELECT user_id, date_trunc('month', end_time)::DATE AS month_start, count(*) AS day_rows,
       count(*) FILTER (booked_cents IS NULL) AS uncovered_rows,
       count(*) FILTER (reported <> booked_cents) AS differing_rows,
       max(abs(reported - booked_cents)) AS max_gap_cents
FROM (SELECT *, if(od_enabled_flag = 1, coalesce(max_amount_cents, 0), 0) AS reported FROM booked_snapshots)
GROUP BY ALL
