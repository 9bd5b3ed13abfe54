-- uses: limit_changes_by_instrument
SELECT user_id, instrument_id, min(rev_timestamp) AS creation_date
FROM limit_changes_by_instrument
WHERE enabled = 1
GROUP BY ALL
