-- uses: exposure_forecast, exposure_at_default
SELECT band, count(*) AS user_count, avg(balance) AS mean_balance, avg(forecast_ead) AS mean_forecast,
       avg(ead) AS mean_ead, avg(abs(forecast_ead - ead)) AS mean_absolute_error
FROM exposure_forecast
JOIN (SELECT user_id, last(ead ORDER BY product) AS ead FROM exposure_at_default GROUP BY user_id) USING (user_id)
GROUP BY band
