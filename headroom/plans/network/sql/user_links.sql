-- Every two users who are directly linked, in both directions.
-- uses: user_accounts, case_parties
WITH respondents AS (
    SELECT case_id, user_id FROM case_parties JOIN bank_users ON user_id = customer_id WHERE party_type = 'RESPONDENT'
)
SELECT a.user_id AS here, b.user_id AS there FROM user_accounts a JOIN user_accounts b USING (client_key)
UNION
SELECT a.user_id, b.user_id FROM respondents a JOIN respondents b USING (case_id)
