-- Per stored launch: payload count, known masses and their sum (NULL if none).
WITH payloads AS (
    SELECT l.id, TRY_CAST(json_extract_string(p.value, '$.mass_kg') AS DOUBLE) AS mass_kg
    FROM launch_records l, json_each(json_extract(l.launch_data, '$.payloads')) p
)
SELECT l.id AS launch_id,
       json_extract_string(l.launch_data, '$.launchpad') AS launchpad,
       CAST(json_array_length(json_extract(l.launch_data, '$.payloads')) AS INTEGER) AS payload_count,
       CAST(COUNT(p.mass_kg) AS INTEGER) AS known_mass_count,
       SUM(p.mass_kg) AS total_mass_kg
FROM launch_records l LEFT JOIN payloads p ON p.id = l.id
GROUP BY l.id, l.launch_data
