-- uses: anomaly_hits
SELECT check_name, count(user_id) AS hit_count, max(conversion_factor) AS max_factor
FROM unnest([
    'high_factor', 'manual_plan_zero_ead', 'zero_limit', 'loan_plan', 'zero_ead_with_balance', 'not_paid_down',
    'reference_after_default', 'high_limit', 'repeated_user'
]) AS checks (check_name)
LEFT JOIN anomaly_hits USING (check_name)
GROUP BY ALL
