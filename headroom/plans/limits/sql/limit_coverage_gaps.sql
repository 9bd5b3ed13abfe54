-- uses: limit_intervals
SELECT user_id,
       max(end_timestamp) OVER earlier + INTERVAL 1 MICROSECOND AS gap_start,
       rev_timestamp - INTERVAL 1 MICROSECOND AS gap_end
FROM limit_intervals
WINDOW earlier AS (PARTITION BY user_id ORDER BY rev_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY gap_start <= gap_end
