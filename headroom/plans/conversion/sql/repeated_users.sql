-- uses: ranked_candidates
SELECT user_id, rn, product, rp_creation_date, limit_amount, ead, conversion_factor,
       first_value(conversion_factor) OVER (PARTITION BY user_id ORDER BY rn) AS chosen_factor
FROM ranked_candidates
QUALIFY rn > 1
