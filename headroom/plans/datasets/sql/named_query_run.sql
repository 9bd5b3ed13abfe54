-- uses: conversion_dataset, limit_intervals, inference_dataset
SELECT 'training' AS run_mode, 'conversion_dataset' AS query_name, 'ok' AS outcome,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM conversion_dataset
UNION ALL SELECT 'training', 'limit_intervals', 'ok', count(*), count(DISTINCT user_id) FROM limit_intervals
UNION ALL SELECT 'inference', 'inference_dataset', 'ok', count(*), count(DISTINCT user_id) FROM inference_dataset
UNION ALL SELECT 'inference', 'limit_intervals', 'unknown_query', NULL, NULL
UNION ALL SELECT 'scoring', 'limit_intervals', 'unknown_mode', NULL, NULL
