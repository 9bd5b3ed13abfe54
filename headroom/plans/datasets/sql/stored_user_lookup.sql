-- uses: user_lookup
SELECT * FROM user_lookup
