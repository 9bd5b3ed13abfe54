-- uses: enabled_limits, daily_positions, defaulted_users, originations, conversion_dataset
WITH month_ends AS (
    SELECT next_month::DATE - 1 AS month_end, next_month - INTERVAL 1 MICROSECOND AS instant
    FROM generate_series(TIMESTAMP '2017-02-01', TIMESTAMP '2024-10-01', INTERVAL 1 MONTH) AS months(next_month)
), in_force AS (
    SELECT DISTINCT ON (month_end, user_id) month_end, user_id, enabled, limit_amount AS booked
    FROM month_ends JOIN enabled_limits ON instant BETWEEN rev_timestamp AND end_timestamp
    ORDER BY rev_timestamp DESC, seq DESC
), rated AS (
    SELECT month_end, user_id, last(rating ORDER BY requested_on, log_id) AS rating
    FROM month_ends JOIN bureau_log ON requested_on <= instant
    WHERE kind = 'score' AND regexp_full_match(rating, '[A-P]')
    GROUP BY ALL
), live AS (
    SELECT month_end, user_id, rating, default_date, creation_date,
           if(booked = 0, max_amount_cents, round(booked * 100)::BIGINT) AS granted,
           (ifnull(outstanding_balance_eur, 0) * 100)::BIGINT AS drawn,
           ifnull(default_date <= month_end + INTERVAL 1 YEAR + INTERVAL 3 DAY, false) AS defaulted,
           if(defaulted, round(ead * 100)::BIGINT, NULL) AS owed
    FROM in_force
    LEFT JOIN (SELECT *, position_date AS month_end FROM daily_positions WHERE od_enabled_flag = 1)
        USING (month_end, user_id)
    LEFT JOIN (SELECT DISTINCT user_id, creation_date FROM originations) USING (user_id)
    LEFT JOIN rated USING (month_end, user_id)
    LEFT JOIN defaulted_users USING (user_id)
    LEFT JOIN (SELECT user_id, ead FROM conversion_dataset) USING (user_id)
    WHERE enabled = 1 AND granted > 0 AND ifnull(default_date > month_end, true)
      AND user_id NOT IN (SELECT user_id FROM bank_users WHERE is_excluded)
)
SELECT month_end, user_id, granted / 100 AS limit_amount, drawn / 100 AS balance,
       (month_end - creation_date::DATE)::INT AS days_on_book, rating, defaulted,
       if(defaulted, default_date - month_end, NULL)::INT AS days_to_default, owed / 100 AS ead,
       CASE WHEN owed <= drawn THEN 0
            WHEN 20 * (granted - drawn) <= granted THEN owed / granted
            ELSE (owed - drawn) / (granted - drawn) END AS conversion_factor
FROM live
