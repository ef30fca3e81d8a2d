-- Payloads and known mass per distinct customer name of each payload.
WITH payloads AS (
    SELECT l.id AS launch_id, p.key AS pos, p.value AS payload,
           TRY_CAST(json_extract_string(p.value, '$.mass_kg') AS DOUBLE) AS mass_kg
    FROM launch_records l, json_each(json_extract(l.launch_data, '$.payloads')) p
), members AS (
    SELECT DISTINCT payloads.launch_id, payloads.pos, payloads.mass_kg, json_extract_string(c.value, '$') AS customer
    FROM payloads, json_each(json_extract(payload, '$.customers')) c
)
SELECT customer, COUNT(*)::BIGINT AS payloads, SUM(mass_kg) AS total_mass_kg
FROM members
GROUP BY customer
