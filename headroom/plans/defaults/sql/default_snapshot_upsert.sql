-- uses: default_snapshot
-- variant: earlier_snapshot = default_snapshot cutoff=2024-10-03
SELECT coalesce(a.user_id, b.user_id) AS user_id,
       CASE WHEN a.user_id IS NULL THEN 'insert' WHEN b.user_id IS NULL THEN 'delete'
            WHEN a IS DISTINCT FROM b THEN 'update' ELSE 'same' END AS change_type,
       a.default_date AS old_default_date, b.default_date AS new_default_date,
       a.default_reason AS old_default_reason, b.default_reason AS new_default_reason
FROM (SELECT DISTINCT * FROM earlier_snapshot) a
FULL JOIN (SELECT DISTINCT * FROM default_snapshot) b ON a.user_id = b.user_id
