-- uses: default_snapshot
SELECT COLUMNS(*)::VARCHAR FROM default_snapshot
