-- The statuses and action names that mark each stage of dunning.
SELECT * FROM (VALUES
    ('status', 'BO_2nd_Official_Notice', 'reminder'),
    ('status', 'BO_2nd_Official_Notice_OD', 'reminder'),
    ('status', 'BO_Revocation_Premium', 'downgrade'),
    ('status', 'Account_closed', 'closure'),
    ('status', 'BO_Account_Closure', 'closure'),
    ('action', 'SECOND_OFFICIAL_NOTIFICATION', 'reminder'),
    ('action', 'SEND_SECOND_OFFICIAL_REMINDER_EMAIL', 'reminder'),
    ('action', 'SECOND_OFFICIAL_REMINDER', 'reminder'),
    ('action', 'SEND_USER_DOWNGRADE_EMAIL', 'downgrade'),
    ('action', 'SEND_CLOSURE_EMAIL', 'closure'),
    ('action', 'ACCOUNT_CLOSED_EMAIL', 'closure')
) AS marks (source, marker, stage)
