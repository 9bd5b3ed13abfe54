-- Every day of the calendar with its first and last microsecond.
SELECT opens::DATE AS day, opens, opens + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS closes
FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS days (opens)
