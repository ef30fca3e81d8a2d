-- Launches and successes per rocket and year as written.
SELECT json_extract_string(launch_data, '$.rocket') AS rocket,
       TRY_CAST(substr(json_extract_string(launch_data, '$.date_utc'), 1, 4) AS INTEGER) AS launch_year,
       COUNT(*)::BIGINT AS total_launches,
       SUM(CASE WHEN json_extract_string(launch_data, '$.success') = 'true' THEN 1 ELSE 0 END)::BIGINT AS successful_launches
FROM launch_records
GROUP BY 1, 2
ORDER BY 1, 2
