-- Every dataset row under the name of each check that it trips.
-- uses: conversion_dataset
SELECT 'high_factor' AS check_name, * FROM conversion_dataset WHERE conversion_factor > 50
UNION ALL SELECT 'manual_plan_zero_ead', * FROM conversion_dataset WHERE product = 'RP_0' AND ead = 0
UNION ALL SELECT 'zero_limit', * FROM conversion_dataset WHERE limit_amount = 0
UNION ALL SELECT 'loan_plan', * FROM conversion_dataset WHERE product = 'RP_2' AND limit_amount <> 0
UNION ALL SELECT 'zero_ead_with_balance', * FROM conversion_dataset WHERE ead = 0 AND balance > 0
UNION ALL SELECT 'not_paid_down', * FROM conversion_dataset WHERE limit_amount <> 0 AND balance <= ead
UNION ALL SELECT 'reference_after_default', * FROM conversion_dataset WHERE reference_date > default_date
UNION ALL SELECT 'high_limit', * FROM conversion_dataset WHERE limit_amount > 10000
UNION ALL SELECT 'repeated_user', * FROM conversion_dataset QUALIFY row_number() OVER (PARTITION BY user_id) > 1
