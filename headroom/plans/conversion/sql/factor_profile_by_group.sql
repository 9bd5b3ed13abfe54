-- uses: conversion_dataset
WITH members AS (
    SELECT unnest(['product', 'default_reason']) AS group_column, unnest([product, default_reason]) AS group_label,
           conversion_factor AS v, product = 'RP_2' AND limit_amount <> 0 AS on_loan_plan
    FROM conversion_dataset
), shapes AS (
    SELECT group_column, group_label, list(v) AS factors, min(v) AS least_v, max(v) AS most_v,
           stddev_samp(v) * pow(count(*), -0.2) AS h, if(least_v = most_v, 0.5, 0) AS pad,
           least_v - pad AS low, (most_v + pad - low) / 30 AS width
    FROM members WHERE v <= 2 GROUP BY group_column, group_label
), bins AS (
    SELECT *, unnest(range(1, 31))::INT AS point_no FROM shapes
), points AS (
    SELECT *, least_v + (point_no - 1) * (most_v - least_v) / 199 AS x
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM shapes WHERE least_v < most_v)
), heights AS (
    SELECT *, list_avg([exp(-pow((x - v) / h, 2) / 2) FOR v IN factors]) / (h * sqrt(2 * pi())) AS height FROM points
)
SELECT group_column, group_label, 'histogram' AS series, point_no, low + (point_no - 1) * width AS x,
       low + point_no * width AS x_end,
       len([v FOR v IN factors IF least(floor((v + 1e-9 - low) / width) + 1, 30) = point_no]) AS user_count,
       NULL::DOUBLE AS density
FROM bins
UNION ALL
SELECT group_column, group_label, 'density', point_no, x, NULL, NULL, if(height < 1e-12, 0, height) FROM heights
UNION ALL
SELECT group_column, group_label, 'high_factor', 1, NULL, NULL, count(*) FILTER (v > 50), NULL
FROM members GROUP BY 1, 2
UNION ALL
SELECT group_column, group_label, 'loan_plan', 1, NULL, NULL, count(*) FILTER (on_loan_plan), NULL
FROM members GROUP BY 1, 2
