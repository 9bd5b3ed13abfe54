-- uses: time_to_default, time_buckets
SELECT bucket_no, diff_bucket, count(user_id) AS user_count
FROM time_buckets
LEFT JOIN time_to_default USING (bucket_no, diff_bucket)
GROUP BY ALL
