-- uses: trigger_events
WITH reasons AS (
    SELECT unnest(range(9)) AS place, unnest([
        'dunning_second_reminder_date', 'dunning_downgrade_date', 'dunning_closure_date', 'write_off_date',
        'dpd_90_date', 'insolvency_date', 'notice_date', 'bureau1_date', 'bureau2_date'
    ]) AS reason
), gaps AS (
    SELECT a.reason AS trigger_a, b.reason AS trigger_b, b.day - a.day AS gap
    FROM trigger_events a
    JOIN trigger_events b USING (user_id)
)
SELECT a.reason AS trigger_a, b.reason AS trigger_b, count(gap) AS both_count,
       count(*) FILTER (gap > 0) AS a_first_count, count(*) FILTER (gap = 0) AS same_day_count,
       avg(gap) AS mean_gap_days
FROM reasons a
JOIN reasons b ON a.place < b.place
LEFT JOIN gaps ON gaps.trigger_a = a.reason AND gaps.trigger_b = b.reason
GROUP BY a.reason, b.reason
