-- Fields read from the stored JSON text by path; objects and arrays read as scalars give NULL.
SELECT CASE WHEN json_type(launch_data, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(launch_data, '$.id') END AS launch_id,
       CASE WHEN json_type(launch_data, '$.date_utc') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(launch_data, '$.date_utc') END AS date_utc,
       CASE WHEN json_type(launch_data, '$.success') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(launch_data, '$.success') END AS success_text,
       CASE WHEN json_type(launch_data, '$.launchpad') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(launch_data, '$.launchpad') END AS launchpad,
       CAST(json_array_length(json_extract(launch_data, '$.payloads')) AS INTEGER) AS payload_count,
       TRY_CAST(json_extract_string(launch_data, '$.payloads[0].mass_kg') AS DOUBLE) AS first_mass_kg,
       CASE WHEN json_type(launch_data, '$.links.patch') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(launch_data, '$.links.patch') END AS patch_scalar
FROM launch_records
