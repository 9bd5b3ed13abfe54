-- uses: trigger_windows, case_parties
SELECT user_id, min(origin_date)::DATE AS insolvency_date
FROM case_parties
JOIN trigger_windows ON user_id = customer_id
WHERE party_type = 'RESPONDENT'
  AND origin_date::DATE BETWEEN since AND until AND created::DATE BETWEEN since AND until
GROUP BY ALL
