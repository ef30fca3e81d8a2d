-- Launches, successes and success percentage per launchpad.
SELECT json_extract_string(launch_data, '$.launchpad') AS launchpad_id,
       COUNT(*)::BIGINT AS total_launches,
       SUM(CASE WHEN json_extract_string(launch_data, '$.success') = 'true' THEN 1 ELSE 0 END)::BIGINT AS successful_launches,
       CAST(SUM(CASE WHEN json_extract_string(launch_data, '$.success') = 'true' THEN 1 ELSE 0 END) AS DOUBLE) * 100.0 / COUNT(*) AS success_rate
FROM launch_records
GROUP BY 1
ORDER BY total_launches DESC, launchpad_id
