-- Payloads, known masses and their sum per launch year as written and orbit.
WITH payloads AS (
    SELECT TRY_CAST(substr(json_extract_string(l.launch_data, '$.date_utc'), 1, 4) AS INTEGER) AS launch_year,
           json_extract_string(p.value, '$.orbit') AS orbit,
           TRY_CAST(json_extract_string(p.value, '$.mass_kg') AS DOUBLE) AS mass_kg
    FROM launch_records l, json_each(json_extract(l.launch_data, '$.payloads')) p
)
SELECT launch_year, orbit, COUNT(*)::BIGINT AS payloads, COUNT(mass_kg)::BIGINT AS known_mass,
       SUM(mass_kg) AS total_mass_kg
FROM payloads
GROUP BY launch_year, orbit
