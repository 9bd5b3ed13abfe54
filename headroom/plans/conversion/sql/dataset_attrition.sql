-- uses: defaulted_users, reference_dates, limits_at_reference
SELECT user_id, default_date,
       CASE WHEN user_id NOT IN (SELECT user_id FROM reference_dates) THEN 'never_enabled'
            WHEN user_id NOT IN (SELECT user_id FROM limits_at_reference) THEN 'no_interval'
            WHEN user_id NOT IN (SELECT user_id FROM limits_at_reference WHERE limit_amount <> 0) THEN 'zero_limit'
            WHEN user_id NOT IN (
                SELECT user_id FROM reference_dates
                WHERE NOT reference_date > ifnull(rp_creation_date, TIMESTAMP '2100-01-01')
            ) THEN 'plan_before_reference'
            WHEN user_id IN (SELECT user_id FROM bank_users WHERE is_excluded) THEN 'excluded'
            ELSE 'kept' END AS outcome
FROM defaulted_users
