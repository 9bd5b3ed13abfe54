-- uses: conversion_dataset, inference_dataset, utilization_bands
WITH banded AS (
    SELECT 'training' AS side, band FROM conversion_dataset JOIN utilization_bands USING (balance, limit_amount)
    UNION ALL
    SELECT 'inference', band FROM inference_dataset JOIN utilization_bands USING (balance, limit_amount)
), counts AS (
    SELECT band, count(*) FILTER (side = 'training') AS training_count,
           count(*) FILTER (side = 'inference') AS inference_count
    FROM unnest([1, 2, 3, 4, 5, 6]) AS bands (band)
    LEFT JOIN banded USING (band)
    GROUP BY ALL
), terms AS (
    SELECT *, (training_count + 0.5e0) / (sum(training_count) OVER () + 3) AS training_share,
           (inference_count + 0.5e0) / (sum(inference_count) OVER () + 3) AS inference_share,
           (inference_share - training_share) * ln(inference_share / training_share) AS psi_term
    FROM counts
)
SELECT *, sum(psi_term) OVER () AS psi FROM terms
