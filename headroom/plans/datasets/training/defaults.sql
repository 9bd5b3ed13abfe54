-- The snapshot repeats a user for each of their instruments.
SELECT DISTINCT user_id, default_date, default_reason FROM default_snapshot
