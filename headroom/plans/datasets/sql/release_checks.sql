-- uses: anomaly_checks
SELECT *, check_name IN ('zero_limit', 'repeated_user') AS is_blocking FROM anomaly_checks
