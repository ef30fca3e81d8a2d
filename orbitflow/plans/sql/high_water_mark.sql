-- Latest stored launch instant and its ISO text in UTC.
WITH t AS (
    SELECT json_extract_string(launch_data, '$.date_utc') AS d FROM launch_records
), p AS (
    SELECT MAX(CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                    THEN TRY_CAST(CASE WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d ELSE d || 'Z' END AS TIMESTAMPTZ) END) AS cursor
    FROM t
)
SELECT cursor,
       CASE WHEN cursor IS NOT NULL THEN
           strftime(timezone('UTC', cursor), '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN epoch_us(cursor) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(cursor) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
           || '+00:00' END AS cursor_text
FROM p
