-- Cores, landing attempts, landings and reused cores per year as written.
SELECT TRY_CAST(substr(json_extract_string(l.launch_data, '$.date_utc'), 1, 4) AS INTEGER) AS launch_year,
       COUNT(*)::BIGINT AS cores,
       SUM(CASE WHEN json_extract_string(c.value, '$.landing_attempt') = 'true' THEN 1 ELSE 0 END)::BIGINT AS attempts,
       SUM(CASE WHEN json_extract_string(c.value, '$.landing_success') = 'true' THEN 1 ELSE 0 END)::BIGINT AS landings,
       SUM(CASE WHEN json_extract_string(c.value, '$.reused') = 'true' THEN 1 ELSE 0 END)::BIGINT AS reused
FROM launch_records l, json_each(json_extract(l.launch_data, '$.cores')) c
GROUP BY 1
