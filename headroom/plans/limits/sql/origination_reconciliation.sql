-- uses: originations, enabled_limits
WITH opened AS (
    SELECT user_id, instrument_id, min(rev_timestamp) AS creation_date
    FROM enabled_limits WHERE enabled = 1 GROUP BY ALL
)
SELECT s.user_id, s.instrument_id, s.creation_date AS snapshot_creation_date, d.creation_date AS dataset_creation_date,
       CASE WHEN d.creation_date IS NULL THEN 'snapshot_only'
            WHEN d.creation_date = s.creation_date THEN 'same' ELSE 'later' END AS outcome
FROM originations s
LEFT JOIN opened d ON s.user_id = d.user_id AND s.instrument_id IS NOT DISTINCT FROM d.instrument_id
