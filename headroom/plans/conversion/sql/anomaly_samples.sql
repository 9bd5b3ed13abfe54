-- uses: anomaly_hits
SELECT check_name, user_id, row_number() OVER (PARTITION BY check_name ORDER BY user_id) AS hit_no,
       product, limit_amount, balance, ead, conversion_factor
FROM anomaly_hits
QUALIFY hit_no <= 50 OR hit_no > count(*) OVER (PARTITION BY check_name) - 50
