-- One row per recorded failure; time and altitude only when JSON integers, reason only when a string.
SELECT l.id AS launch_id,
       CAST(f.key AS INTEGER) AS failure_pos,
       CASE WHEN json_type(f.value, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(f.value, '$.time') AS BIGINT) END AS time_s,
       CASE WHEN json_type(f.value, '$.altitude') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(f.value, '$.altitude') AS BIGINT) END AS altitude_km,
       CASE WHEN json_type(f.value, '$.reason') = 'VARCHAR' THEN json_extract_string(f.value, '$.reason') END AS reason
FROM launch_records l, json_each(json_extract(l.launch_data, '$.failures')) f
