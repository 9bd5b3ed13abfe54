-- uses: conversion_dataset
WITH factors AS (
    SELECT conversion_factor AS v FROM conversion_dataset WHERE v <= 2
), span AS (
    SELECT if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS low, max(v) + pad AS high
    FROM factors
    HAVING count(*) > 0
), bins AS (
    SELECT low, high, unnest(range(1, 31))::INT AS bin_no FROM span
)
SELECT bin_no, low + (bin_no - 1) * (high - low) / 30 AS bin_low, low + bin_no * (high - low) / 30 AS bin_high,
       count(v) AS user_count
FROM bins
LEFT JOIN factors ON bin_no = least(floor(30 * (v - low) / (high - low)) + 1, 30)
GROUP BY ALL
