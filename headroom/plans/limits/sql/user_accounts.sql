-- One row per entry of a user's list of accounts.
SELECT user_id, entry.* FROM (SELECT user_id, unnest(accounts) AS entry FROM bank_users)
