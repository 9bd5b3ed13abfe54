-- uses: conversion_dataset
SELECT coalesce(product, 'ALL') AS product, coalesce(default_reason, 'ALL') AS default_reason,
       count(*) AS user_count, count(*) FILTER (conversion_factor = 0) AS zero_count,
       avg(conversion_factor) AS mean_factor, median(conversion_factor) AS median_factor,
       max(conversion_factor) AS max_factor, sum(ead::DECIMAL(28,2))::DECIMAL(28,2) AS total_ead
FROM conversion_dataset d
GROUP BY CUBE (d.product, d.default_reason)
HAVING count(*) > 0
