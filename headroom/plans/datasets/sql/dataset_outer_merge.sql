-- uses: conversion_dataset, inference_dataset
SELECT user_id, default_date, default_reason, reference_date, rp_creation_date, product,
       x.limit_amount AS limit_amount_x, x.balance AS balance_x, ead, x.avg_utilization_0m AS avg_utilization_0m_x,
       conversion_factor,
       y.limit_amount AS limit_amount_y, y.balance AS balance_y, y.avg_utilization_0m AS avg_utilization_0m_y,
       days_on_book, rating
FROM conversion_dataset x
FULL JOIN inference_dataset y USING (user_id)
