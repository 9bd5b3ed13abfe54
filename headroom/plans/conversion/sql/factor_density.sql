-- uses: conversion_dataset
WITH shape AS (
    SELECT list(v) AS factors, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM (SELECT conversion_factor AS v FROM conversion_dataset WHERE v <= 2)
    HAVING count(DISTINCT v) > 1
), curve AS (
    SELECT point_no, low + (point_no - 1) * (high - low) / 199 AS x, h, unnest(factors) AS v
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM shape)
)
SELECT point_no, x, if(height < 1e-12, 0, height) AS density
FROM (SELECT point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height FROM curve GROUP BY ALL)
