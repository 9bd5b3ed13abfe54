-- uses: days_past_due
WITH days AS (
    SELECT DISTINCT user_id, arrears_date FROM days_past_due WHERE user_id IS NOT NULL
), runs AS (
    SELECT *, arrears_date - (row_number() OVER (PARTITION BY user_id ORDER BY arrears_date))::INT AS run FROM days
), spells AS (
    SELECT user_id, min(arrears_date) AS spell_start, max(arrears_date) AS spell_end, count(*)::INT AS spell_days
    FROM runs
    GROUP BY user_id, run
)
SELECT user_id, (row_number() OVER by_start)::INT AS spell_no, spell_start, spell_end, spell_days,
       (lead(spell_start) OVER by_start - spell_end - 1)::INT AS clear_days
FROM spells
WINDOW by_start AS (PARTITION BY user_id ORDER BY spell_start)
