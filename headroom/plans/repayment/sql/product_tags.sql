-- uses: enabled_limits, repayment_plans
SELECT user_id, instrument_id, opened AS creation_date, coalesce(product, 'OD') AS product,
       repayment_plans.creation_date AS rp_creation_date
FROM (SELECT user_id, instrument_id, min(rev_timestamp) AS opened FROM enabled_limits WHERE enabled = 1 GROUP BY ALL)
LEFT JOIN repayment_plans USING (user_id)
