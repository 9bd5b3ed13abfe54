-- Every eligible combination of a user's plans and limits, with its factor and its rank.
-- uses: reference_dates, limits_at_reference, exposure_at_default
WITH eligible AS (
    SELECT *, (limit_amount * 100)::BIGINT AS l, (balance * 100)::BIGINT AS b, (ead * 100)::BIGINT AS e
    FROM reference_dates
    JOIN limits_at_reference USING (user_id, reference_date)
    JOIN exposure_at_default USING (user_id, product, default_date)
    LEFT JOIN bank_users USING (user_id)
    WHERE limit_amount <> 0 AND is_excluded IS NOT TRUE
      AND NOT reference_date > ifnull(rp_creation_date, TIMESTAMP '2100-01-01')
)
SELECT user_id, default_date, default_reason, reference_date, rp_creation_date, product, limit_amount, balance, ead,
       b / l AS avg_utilization_0m,
       CASE WHEN e <= b THEN 0
            WHEN l = b OR 20 * (l - b) <= l THEN e / l
            ELSE (e - b) / (l - b) END AS conversion_factor,
       (row_number() OVER (
           PARTITION BY user_id
           ORDER BY l IS DISTINCT FROM preferred_limit * 100, rp_creation_date DESC NULLS FIRST, rev_timestamp DESC,
                    product, l DESC
       ))::INT AS rn
FROM eligible
