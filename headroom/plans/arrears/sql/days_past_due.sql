-- uses: calendar_days
SELECT user_id, day AS arrears_date, (day - start_in_arrears::DATE + 1)::INT AS dpd
FROM arrears
JOIN calendar_days ON start_in_arrears <= closes AND closes <= end_in_arrears
