WITH recent AS (
    SELECT user_id, 'primary' AS origin, seq, created AS rev_timestamp, NULL::TIMESTAMP AS end_timestamp,
           (status IS NOT DISTINCT FROM 'ENABLED')::INT AS enabled,
           amount_cents AS max_amount_cents, user_amount_cents, potential_amount_cents
    FROM limit_history
    WHERE user_id IS NOT NULL AND created IS NOT NULL
)
SELECT * FROM recent
UNION ALL
SELECT b.user_id, 'legacy', g.seq, g.rev_timestamp, g.end_timestamp, g.enabled,
       g.max_amount_cents, g.user_amount_cents, g.potential_max_amount_cents
FROM limit_history_legacy g
JOIN bank_users b ON b.user_created = g.user_created
WHERE g.rev_timestamp < (SELECT min(r.rev_timestamp) FROM recent r WHERE r.user_id = b.user_id)
