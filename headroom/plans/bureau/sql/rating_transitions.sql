WITH scores AS (
    SELECT DISTINCT log_id, user_id, requested_on, rating, left(provider, 7) AS bureau
    FROM bureau_log
    WHERE kind = 'score' AND user_id IS NOT NULL AND requested_on IS NOT NULL
      AND regexp_full_match(rating, '[A-P]') AND (starts_with(provider, 'BUREAU1') OR provider = 'BUREAU2')
), steps AS (
    SELECT bureau, rating AS from_rating,
           lead(rating) OVER (PARTITION BY user_id, bureau ORDER BY requested_on, log_id) AS to_rating
    FROM scores
)
SELECT bureau, from_rating, to_rating, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY bureau, from_rating) AS from_share
FROM steps
WHERE to_rating IS NOT NULL
GROUP BY bureau, from_rating, to_rating
