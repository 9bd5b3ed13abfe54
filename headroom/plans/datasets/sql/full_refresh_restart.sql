-- uses: plan_tracker_ingest, default_snapshot, conversion_dataset, limit_intervals, training_set_inner
SELECT 'plan_tracker_ingest' AS stage, 1 AS run_no, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM plan_tracker_ingest
WHERE problem IS NULL
UNION ALL SELECT 'default_snapshot', 1, count(*), count(DISTINCT user_id) FROM default_snapshot
UNION ALL SELECT 'conversion_dataset', 2, count(*), count(DISTINCT user_id) FROM conversion_dataset
UNION ALL SELECT 'limit_intervals', 2, count(*), count(DISTINCT user_id) FROM limit_intervals
UNION ALL SELECT 'training_set_inner', 2, count(*), count(DISTINCT user_id) FROM training_set_inner
