-- Names held by more than one stored launch, compared exactly.
SELECT json_extract_string(launch_data, '$.name') AS name, COUNT(id)::BIGINT AS launches
FROM launch_records
GROUP BY 1
HAVING COUNT(id) > 1
