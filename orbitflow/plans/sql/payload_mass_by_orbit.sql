-- Payload count, known masses, their sum and mean per orbit.
WITH payloads AS (
    SELECT json_extract_string(p.value, '$.orbit') AS orbit,
           TRY_CAST(json_extract_string(p.value, '$.mass_kg') AS DOUBLE) AS mass_kg
    FROM launch_records l, json_each(json_extract(l.launch_data, '$.payloads')) p
)
SELECT orbit, COUNT(*)::BIGINT AS payloads, COUNT(mass_kg)::BIGINT AS known_mass,
       SUM(mass_kg) AS total_mass_kg, AVG(mass_kg) AS average_mass_kg
FROM payloads
GROUP BY orbit
