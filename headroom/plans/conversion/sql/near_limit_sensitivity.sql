-- uses: conversion_dataset
WITH trials AS (
    SELECT unnest([0, 0.025, 0.05, 0.1, 0.2]) AS share, conversion_factor,
           (limit_amount * 100)::BIGINT AS l, (balance * 100)::BIGINT AS b, (ead * 100)::BIGINT AS e
    FROM conversion_dataset
), factors AS (
    SELECT *, l = b OR l - b <= share * l AS is_near,
           if(e <= b, 0, if(is_near, e / l, (e - b) / (l - b))) AS factor
    FROM trials
)
SELECT share::DOUBLE AS near_limit_share, count(*) FILTER (is_near) AS near_limit_count,
       count(*) FILTER (factor <> conversion_factor) AS changed_count,
       count(*) FILTER (factor > 2) AS outlier_count, avg(factor) AS mean_factor, max(factor) AS max_factor
FROM factors
GROUP BY share
