-- Every trigger date of every user, one per row, with the trigger's priority.
-- uses: dunning_dates, first_write_off, first_dpd_90, first_insolvency, first_notice
-- uses: bureau_double_trigger, bureau_rating_trigger
SELECT * FROM (
    SELECT user_id, 1, 'dunning_second_reminder_date', dunning_second_reminder_date FROM dunning_dates
    UNION ALL SELECT user_id, 2, 'dunning_downgrade_date', dunning_downgrade_date FROM dunning_dates
    UNION ALL SELECT user_id, 3, 'dunning_closure_date', dunning_closure_date FROM dunning_dates
    UNION ALL SELECT user_id, 4, 'write_off_date', write_off_date FROM first_write_off
    UNION ALL SELECT user_id, 5, 'dpd_90_date', dpd_90_date FROM first_dpd_90
    UNION ALL SELECT user_id, 6, 'insolvency_date', insolvency_date FROM first_insolvency
    UNION ALL SELECT user_id, 7, 'notice_date', notice_date FROM first_notice
    UNION ALL SELECT user_id, 8, 'bureau1_date', bureau1_date FROM bureau_double_trigger
    UNION ALL SELECT user_id, 9, 'bureau2_date', bureau2_date FROM bureau_rating_trigger
) AS events (user_id, priority, reason, day)
WHERE day IS NOT NULL
