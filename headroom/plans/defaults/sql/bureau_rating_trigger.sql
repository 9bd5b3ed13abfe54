-- uses: trigger_windows
SELECT user_id, min(requested_on)::DATE AS bureau2_date
FROM bureau_log
JOIN trigger_windows USING (user_id)
WHERE kind = 'score' AND rating = 'P' AND provider = 'BUREAU2' AND requested_on::DATE BETWEEN since AND until
GROUP BY ALL
