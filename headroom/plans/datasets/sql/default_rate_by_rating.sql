-- uses: inference_dataset, defaulted_users
SELECT coalesce(rating, 'UNRATED') AS rating, count(*) AS user_count, count(default_date) AS default_count,
       default_count / user_count AS default_rate,
       coalesce(sum(limit_amount) FILTER (default_date IS NOT NULL), 0) / sum(limit_amount) AS limit_weighted_rate
FROM inference_dataset
LEFT JOIN defaulted_users USING (user_id)
GROUP BY 1
