-- uses: conversion_dataset, risk_drivers
WITH drivers AS (
    SELECT unnest(names) AS driver, generate_subscripts(names, 1) AS place
    FROM (SELECT ['limit_amount', 'avg_utilization_0m', 'avg_utilization_3m', 'avg_utilization_12m', 'over_limit_days',
                  'arrears_days', 'max_dpd', 'dunning_processes', 'rating'] AS names)
), points AS (
    SELECT driver, round(conversion_factor, 9) AS y,
           round([limit_amount, avg_utilization_0m, avg_utilization_3m, avg_utilization_12m, over_limit_days,
                  arrears_days, max_dpd, dunning_processes, ascii(rating)][place], 9) AS x
    FROM conversion_dataset JOIN risk_drivers USING (user_id), drivers
    WHERE run_mode = 'training'
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY driver ORDER BY x) + (count(*) OVER (PARTITION BY driver, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY driver ORDER BY y) + (count(*) OVER (PARTITION BY driver, y) - 1) / 2 AS y_rank
    FROM points WHERE x IS NOT NULL
), correlated AS (
    SELECT driver, corr(x_rank, y_rank) AS spearman FROM ranked GROUP BY ALL HAVING min(x) < max(x) AND min(y) < max(y)
), paired AS (
    SELECT driver, avg(sign(a.x - b.x)) AS somers_d
    FROM ranked a JOIN ranked b USING (driver) WHERE a.y > b.y GROUP BY ALL
), counted AS (
    SELECT driver, count(x) AS user_count, count(y) - count(x) AS missing_count
    FROM drivers LEFT JOIN points USING (driver) GROUP BY ALL
)
SELECT counted.*, round(spearman, 9) AS spearman, round(somers_d, 9) AS somers_d
FROM counted LEFT JOIN correlated USING (driver) LEFT JOIN paired USING (driver)
