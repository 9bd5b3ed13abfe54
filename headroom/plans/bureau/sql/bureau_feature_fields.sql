WITH records AS (
    SELECT DISTINCT log_id, user_id, feature_code, if(json_valid(feature_json), feature_json, NULL) AS body
    FROM bureau_log
    WHERE kind = 'feature'
)
SELECT log_id, user_id, feature_code, coalesce(json_type(body) = 'OBJECT', false) AS readable,
       if(regexp_full_match(body ->> '$.reported_on', '\d{4}-\d\d-\d\d'),
          try_cast(body ->> '$.reported_on' AS DATE), NULL) AS reported_on,
       if(json_type(body, '$.claim.cents') IN ('BIGINT', 'UBIGINT'),
          try_cast(body ->> '$.claim.cents' AS BIGINT), NULL) AS claim_cents,
       if(json_type(body, '$.entries') = 'ARRAY', json_array_length(body, '$.entries'), NULL)::INT AS entry_count,
       if(json_type(body, '$.nachmeldegrund') = 'VARCHAR', body ->> '$.nachmeldegrund', NULL) AS follow_up
FROM records
