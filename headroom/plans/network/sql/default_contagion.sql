-- No shortest chain is longer than its group, which ends the search.
-- uses: user_links, linked_user_groups, defaulted_users
WITH RECURSIVE walks (user_id, hops, source_user_id, source_default_date, group_size) AS (
    SELECT user_id, 0, user_id, default_date, group_size FROM defaulted_users JOIN linked_user_groups USING (user_id)
    UNION
    SELECT there, hops + 1, source_user_id, source_default_date, group_size
    FROM walks
    JOIN user_links ON here = user_id
    WHERE hops < group_size
)
SELECT DISTINCT ON (user_id) * EXCLUDE (group_size) FROM walks ORDER BY hops, source_default_date, source_user_id
