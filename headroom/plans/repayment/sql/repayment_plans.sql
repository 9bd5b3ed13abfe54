-- uses: plan_tracker_ingest, plan_loan_revisions, user_accounts
SELECT DISTINCT * FROM (
    SELECT user_id, 'RP_0', date_trunc('day', min(creation_date))::TIMESTAMP
    FROM plan_tracker_ingest WHERE problem IS NULL GROUP BY user_id
    UNION ALL
    SELECT user_id, 'RP_1', date_trunc('day', created) FROM collection_log WHERE feed = 'plan'
    UNION ALL
    SELECT holder.user_id, 'RP_2', creation_date
    FROM plan_loan_revisions JOIN user_accounts holder ON client_key = account_holder_key
    WHERE is_current AND end_timestamp = TIMESTAMP '2100-01-01'
) AS found (user_id, product, creation_date)
WHERE user_id IS NOT NULL
