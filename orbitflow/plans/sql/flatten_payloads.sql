-- One row per payload of every stored launch.
SELECT l.id AS launch_id,
       CAST(p.key AS INTEGER) AS payload_pos,
       json_extract_string(p.value, '$.id') AS payload_id,
       json_extract_string(p.value, '$.name') AS payload_name,
       json_extract_string(p.value, '$.type') AS type,
       json_extract_string(p.value, '$.orbit') AS orbit,
       TRY_CAST(json_extract_string(p.value, '$.mass_kg') AS DOUBLE) AS mass_kg,
       TRY_CAST(json_extract_string(p.value, '$.mass_lbs') AS DOUBLE) AS mass_lbs,
       CAST(json_array_length(json_extract(p.value, '$.customers')) AS INTEGER) AS customer_count
FROM launch_records l, json_each(json_extract(l.launch_data, '$.payloads')) p
