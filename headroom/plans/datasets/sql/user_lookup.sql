-- uses: training_set_left
SELECT * FROM training_set_left WHERE user_id IN (SELECT user_id FROM bank_users WHERE is_watched)
