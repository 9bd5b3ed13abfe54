WITH recent AS (
    SELECT user_id, min(created) AS cut_over, count(*) AS primary_rows,
           first(amount_cents ORDER BY created, seq) AS first_amount
    FROM limit_history
    WHERE user_id IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
), older AS (
    SELECT user_id, g.*, coalesce(rev_timestamp < cut_over, false) AS kept
    FROM limit_history_legacy g
    JOIN bank_users USING (user_created)
    LEFT JOIN recent USING (user_id)
), counted AS (
    SELECT user_id, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
           last(max_amount_cents ORDER BY rev_timestamp, seq) FILTER (kept) AS last_amount
    FROM older
    GROUP BY ALL
)
SELECT user_id, cut_over, coalesce(primary_rows, 0) AS primary_rows, coalesce(kept_rows, 0) AS legacy_kept,
       coalesce(dropped_rows, 0) AS legacy_dropped, first_amount - last_amount AS amount_step_cents
FROM recent
FULL JOIN counted USING (user_id)
