-- uses: defaulted_users, product_tags, last_limit_increase
SELECT DISTINCT user_id, default_date, default_reason,
       if(increase_date >= earliest, increase_date, earliest) AS reference_date,
       rp_creation_date, if(rp_creation_date > default_date, 'OD', product) AS product
FROM (
    SELECT *, greatest((default_date - 365)::TIMESTAMP, creation_date) AS earliest
    FROM defaulted_users
    JOIN product_tags USING (user_id)
    LEFT JOIN last_limit_increase USING (user_id)
)
