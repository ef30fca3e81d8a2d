-- Instants of the stored date texts; text without a zone is read as UTC.
WITH t AS (
    SELECT id, json_extract_string(launch_data, '$.date_utc') AS d,
           json_extract_string(launch_data, '$.static_fire_date_utc') AS s
    FROM launch_records
), p AS (
    SELECT id, d,
           CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d ELSE d || 'Z' END AS TIMESTAMPTZ) END AS launch_ts,
           CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches(s, '(Z|[+-]\d{2}:\d{2})$') THEN s ELSE s || 'Z' END AS TIMESTAMPTZ) END AS static_fire_ts
    FROM t
)
SELECT id AS launch_id, launch_ts,
       CASE WHEN launch_ts IS NOT NULL THEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') END AS date_has_offset,
       static_fire_ts
FROM p
