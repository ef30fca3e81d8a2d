-- Launches, launches with fairings, recovery attempts, recoveries and reuse per year.
SELECT TRY_CAST(substr(json_extract_string(launch_data, '$.date_utc'), 1, 4) AS INTEGER) AS launch_year,
       COUNT(*)::BIGINT AS launches,
       SUM(CASE WHEN json_type(json_extract(launch_data, '$.fairings')) = 'OBJECT' THEN 1 ELSE 0 END)::BIGINT AS with_fairings,
       SUM(CASE WHEN json_extract_string(launch_data, '$.fairings.recovery_attempt') = 'true' THEN 1 ELSE 0 END)::BIGINT AS recovery_attempts,
       SUM(CASE WHEN json_extract_string(launch_data, '$.fairings.recovered') = 'true' THEN 1 ELSE 0 END)::BIGINT AS recovered,
       SUM(CASE WHEN json_extract_string(launch_data, '$.fairings.reused') = 'true' THEN 1 ELSE 0 END)::BIGINT AS reused
FROM launch_records
GROUP BY 1
