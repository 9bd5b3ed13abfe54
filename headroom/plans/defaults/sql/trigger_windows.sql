-- The days on which an event can put each borrower in default.
-- uses: originations
SELECT DISTINCT user_id, creation_date::DATE AS since, DATE '$cutoff' AS until FROM originations
