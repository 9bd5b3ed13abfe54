-- uses: trigger_windows
SELECT user_id, min(day) AS bureau1_date
FROM (
    SELECT user_id, requested_on::DATE AS day
    FROM bureau_log
    WHERE kind = 'score' AND rating IN ('N', 'O', 'P') AND starts_with(provider, 'BUREAU1')
    INTERSECT
    SELECT user_id, requested_on::DATE
    FROM bureau_log
    WHERE kind = 'feature' AND feature_code IN ('EV', 'HB', 'IA', 'IE', 'IS', 'RA', 'RV', 'S1', 'S2', 'S3')
      AND NOT (contains(feature_json, 'nachmeldegrund') AND regexp_matches(feature_json, 'lösch|erledigungsvermerk'))
)
JOIN trigger_windows USING (user_id)
WHERE day BETWEEN since AND until
GROUP BY ALL
