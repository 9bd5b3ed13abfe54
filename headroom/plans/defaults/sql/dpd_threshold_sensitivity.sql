-- uses: default_snapshot, defaulted_users
-- variant: snapshot_30 = default_snapshot dpd=30
-- variant: snapshot_60 = default_snapshot dpd=60
-- variant: snapshot_180 = default_snapshot dpd=180
WITH tried AS (
    SELECT 30 AS n, * FROM snapshot_30 UNION SELECT 60, * FROM snapshot_60
    UNION SELECT 90, * FROM default_snapshot UNION SELECT 180, * FROM snapshot_180
)
SELECT dpd_threshold, count(t.user_id) AS default_count,
       count(*) FILTER (t.default_reason = 'dpd_90_date') AS dpd_reason_count,
       count(t.user_id) - count(d.user_id) AS added_count,
       (SELECT count(*) FROM defaulted_users) - count(d.user_id) AS removed_count,
       count(*) FILTER (t.default_date <> d.default_date) AS moved_count
FROM unnest([30, 60, 90, 180]) AS thresholds (dpd_threshold)
LEFT JOIN tried t ON n = dpd_threshold
LEFT JOIN defaulted_users d ON d.user_id = t.user_id
GROUP BY dpd_threshold
