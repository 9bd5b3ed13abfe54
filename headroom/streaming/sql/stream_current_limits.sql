SELECT DISTINCT ON (user_id)
       user_id, seq, created AS changed_at, if(status = 'ENABLED', 1, 0) AS enabled,
       if(status = 'ENABLED', coalesce(amount_cents, 0), 0) AS limit_cents
FROM limit_history
WHERE user_id IS NOT NULL AND created IS NOT NULL
ORDER BY created DESC, seq DESC
