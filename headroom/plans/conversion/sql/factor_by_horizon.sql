-- uses: conversion_dataset, usable_positions
SELECT user_id, (default_date - position_date)::INT AS horizon_days,
       granted / 100 AS limit_amount, owed / 100 AS balance, ead,
       CASE WHEN at_default <= owed THEN 0
            WHEN 20 * (granted - owed) <= granted THEN at_default / granted
            ELSE (at_default - owed) / (granted - owed) END AS conversion_factor
FROM (SELECT *, (ead * 100)::BIGINT AS at_default FROM conversion_dataset)
JOIN usable_positions USING (user_id)
WHERE horizon_days IN (30, 90, 180, 270, 365)
