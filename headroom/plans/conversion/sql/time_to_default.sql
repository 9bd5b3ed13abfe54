-- uses: conversion_dataset, time_buckets
WITH spans AS (
    SELECT user_id, reference_date, default_date,
           floor(date_diff('microsecond', reference_date, default_date::TIMESTAMP) / 86400e6)::INT AS days_to_default
    FROM conversion_dataset
)
SELECT spans.*, bucket_no, diff_bucket FROM spans JOIN time_buckets ON days_to_default BETWEEN fewest AND most
