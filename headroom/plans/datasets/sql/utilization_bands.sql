-- The band of every balance and limit that occur in either dataset.
-- uses: conversion_dataset, inference_dataset
SELECT balance, limit_amount,
       CASE WHEN ratio <= 0 THEN 1 WHEN ratio < 0.25 THEN 2 WHEN ratio < 0.5 THEN 3
            WHEN ratio < 0.75 THEN 4 WHEN ratio < 0.95 THEN 5 ELSE 6 END AS band
FROM (
    SELECT *, round(balance * 100) / round(limit_amount * 100) AS ratio
    FROM (
        SELECT balance, limit_amount FROM conversion_dataset
        UNION SELECT balance, limit_amount FROM inference_dataset
    )
)
