-- uses: conversion_dataset, utilization_bands
WITH capped AS (
    SELECT band, year(default_date)::INT AS default_year, least(conversion_factor, 2) AS factor
    FROM conversion_dataset
    JOIN utilization_bands USING (balance, limit_amount)
)
SELECT y.*, count(e.factor) AS history_count, avg(e.factor) AS estimated_factor
FROM (SELECT band, default_year, count(*) AS user_count, avg(factor) AS realized_factor FROM capped GROUP BY ALL) y
LEFT JOIN capped e ON e.band = y.band AND e.default_year < y.default_year
GROUP BY ALL
