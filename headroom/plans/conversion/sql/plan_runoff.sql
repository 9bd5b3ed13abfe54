-- uses: conversion_dataset, plan_balances
SELECT product, days_after, count(*) AS user_count, sum(ead::DECIMAL(28,2))::DECIMAL(28,2) AS total_ead,
       sum(ifnull(outstanding_balance_eur, 0))::DECIMAL(28,2) AS total_remaining,
       total_remaining::DOUBLE / total_ead::DOUBLE AS remaining_share
FROM (SELECT *, unnest([30, 90, 180, 365]) AS days_after FROM conversion_dataset) d
LEFT JOIN plan_balances b ON b.user_id = d.user_id AND balance_date = default_date + days_after
WHERE product IN ('RP_1', 'RP_2') AND ead > 0 AND default_date + days_after <= DATE '2025-12-31'
  AND (balance_date IS NULL OR outstanding_balance_eur IS NOT NULL)
GROUP BY product, days_after
