-- Object entries of the chosen pages whose date_utc names an instant after 2025-06-01T00:00:00Z.
WITH chosen AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY fetch_run, page_no ORDER BY landed_at, page_uid) AS rn
        FROM landed_pages) WHERE rn = 1
), readable AS (
    SELECT fetch_run, page_no, body FROM chosen WHERE COALESCE(TRY(json_type(body)) = 'OBJECT', FALSE)
), entries AS (
    SELECT r.fetch_run, r.page_no, CAST(d.key AS INTEGER) AS pos, d.value AS entry
    FROM readable r, json_each(CASE WHEN json_type(r.body, '$.docs') = 'ARRAY' THEN json_extract(r.body, '$.docs') END) d
), dated AS (
    SELECT fetch_run, page_no, pos,
           CASE WHEN json_type(entry, '$.id') = 'VARCHAR' THEN json_extract_string(entry, '$.id') END AS doc_id,
           CASE WHEN json_type(entry, '$.date_utc') = 'VARCHAR' THEN json_extract_string(entry, '$.date_utc') END AS d
    FROM entries
    WHERE json_type(entry) = 'OBJECT'
), parsed AS (
    SELECT fetch_run, page_no, pos, doc_id, d AS date_utc,
           CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d ELSE d || 'Z' END AS TIMESTAMPTZ) END AS launch_ts
    FROM dated
)
SELECT fetch_run, page_no, pos, doc_id, date_utc, launch_ts
FROM parsed
WHERE launch_ts > TIMESTAMPTZ '2025-06-01 00:00:00+00'
