-- uses: user_links
WITH RECURSIVE reach (user_id, member) AS (
    SELECT user_id, user_id FROM bank_users
    UNION
    SELECT user_id, there FROM reach JOIN user_links ON here = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
