-- One row per defaulted user.
-- uses: default_snapshot
SELECT DISTINCT user_id, default_date, default_reason FROM default_snapshot
