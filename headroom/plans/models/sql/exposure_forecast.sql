-- uses: conversion_dataset, inference_dataset, utilization_bands
WITH known AS (
    SELECT band, least(conversion_factor, 2) AS factor
    FROM conversion_dataset
    JOIN utilization_bands USING (balance, limit_amount)
    WHERE default_date <= DATE '2024-09-30'
), pooled AS (
    SELECT user_id, band, limit_amount, balance, coalesce(mean, (SELECT avg(factor) FROM known)) AS pooled_factor
    FROM inference_dataset
    JOIN utilization_bands USING (balance, limit_amount)
    LEFT JOIN (SELECT band, avg(factor) AS mean FROM known GROUP BY ALL) USING (band)
)
SELECT *, CASE WHEN band < 6 THEN balance + pooled_factor * (limit_amount - balance)
               WHEN balance > pooled_factor * limit_amount THEN balance
               ELSE pooled_factor * limit_amount END AS forecast_ead
FROM pooled
