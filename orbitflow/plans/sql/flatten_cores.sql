-- One row per core; a launch without cores gives one row of NULLs.
SELECT l.id AS launch_id,
       CAST(c.key AS INTEGER) AS core_pos,
       json_extract_string(c.value, '$.core') AS core_id,
       TRY_CAST(json_extract_string(c.value, '$.flight') AS BIGINT) AS flight,
       TRY_CAST(json_extract_string(c.value, '$.reused') AS BOOLEAN) AS reused,
       TRY_CAST(json_extract_string(c.value, '$.landing_attempt') AS BOOLEAN) AS landing_attempt,
       TRY_CAST(json_extract_string(c.value, '$.landing_success') AS BOOLEAN) AS landing_success,
       json_extract_string(c.value, '$.landing_type') AS landing_type,
       json_extract_string(c.value, '$.landpad') AS landpad
FROM launch_records l LEFT JOIN json_each(json_extract(l.launch_data, '$.cores')) c ON TRUE
