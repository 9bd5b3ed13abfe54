-- uses: trigger_windows, days_past_due
SELECT user_id, min(arrears_date) AS dpd_90_date
FROM days_past_due
JOIN trigger_windows USING (user_id)
WHERE dpd = $dpd AND arrears_date BETWEEN since AND until
GROUP BY ALL
