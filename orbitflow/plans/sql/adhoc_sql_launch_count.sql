-- Number of stored launches.
SELECT COUNT(*)::BIGINT AS launch_count FROM launch_records
