-- uses: roll_rates
WITH RECURSIVE chances AS (
    SELECT from_bucket, to_bucket, sum(user_count) / sum(sum(user_count)) OVER (PARTITION BY from_bucket) AS chance
    FROM roll_rates
    WHERE from_bucket <> '90+'
    GROUP BY from_bucket, to_bucket
), spread (start_bucket, months, bucket, share) AS (
    SELECT bucket, 0, bucket, 1::DOUBLE FROM unnest(['current', '1-29', '30-59', '60-89']) AS starts (bucket)
    UNION ALL
    SELECT start_bucket, months + 1, coalesce(to_bucket, bucket), sum(share * coalesce(chance, 1))
    FROM spread
    LEFT JOIN chances ON from_bucket = bucket
    WHERE months < 36
    GROUP BY ALL
)
SELECT start_bucket, months AS horizon_months, coalesce(sum(share) FILTER (bucket = '90+'), 0) AS probability
FROM spread
WHERE months > 0
GROUP BY ALL
