-- Stored delays that differ from the delay recomputed from the two date texts.
WITH t AS (
    SELECT id, json_extract_string(launch_data, '$.date_utc') AS d,
           json_extract_string(launch_data, '$.static_fire_date_utc') AS s,
           TRY_CAST(json_extract_string(launch_data, '$.launch_delay_seconds') AS BIGINT) AS stored_delay
    FROM launch_records
), p AS (
    SELECT id, stored_delay,
           CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d ELSE d || 'Z' END AS TIMESTAMPTZ) END AS launch_ts,
           CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches(s, '(Z|[+-]\d{2}:\d{2})$') THEN s ELSE s || 'Z' END AS TIMESTAMPTZ) END AS fire_ts,
           regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') = regexp_matches(s, '(Z|[+-]\d{2}:\d{2})$') AS comparable
    FROM t
), r AS (
    SELECT id, stored_delay,
           CASE WHEN launch_ts IS NOT NULL AND fire_ts IS NOT NULL AND comparable
                THEN CAST(sign(epoch_us(launch_ts) - epoch_us(fire_ts)) * (abs(epoch_us(launch_ts) - epoch_us(fire_ts)) // 1000000) AS BIGINT) END AS recomputed_delay
    FROM p
)
SELECT id AS launch_id, stored_delay, recomputed_delay
FROM r
WHERE stored_delay IS DISTINCT FROM recomputed_delay
