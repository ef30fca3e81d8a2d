-- Per landed row: readability, envelope fields, entry counts and whether it is the chosen copy.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fetch_run, page_no ORDER BY landed_at, page_uid) = 1 AS chosen,
           COALESCE(TRY(json_type(body)) = 'OBJECT', FALSE) AS readable
    FROM landed_pages
), parsed AS (
    SELECT *, CASE WHEN readable THEN body END AS doc FROM ranked
)
SELECT page_uid, fetch_run, page_no, readable,
       CASE WHEN readable THEN json_type(doc, '$.docs') = 'ARRAY' AND json_type(doc, '$.docs') IS NOT NULL END AS has_docs,
       CASE WHEN readable AND json_type(doc, '$.hasNextPage') = 'BOOLEAN' THEN json_extract_string(doc, '$.hasNextPage') = 'true' END AS has_next_page,
       CASE WHEN readable THEN CAST(COALESCE(CASE WHEN json_type(doc, '$.docs') = 'ARRAY' THEN json_array_length(doc, '$.docs') END, 0) AS INTEGER) END AS entries,
       CASE WHEN readable THEN CAST(COALESCE((SELECT COUNT(*) FROM json_each(json_extract(doc, '$.docs')) d WHERE d.type <> 'OBJECT' AND json_type(doc, '$.docs') = 'ARRAY'), 0) AS INTEGER) END AS non_objects,
       chosen
FROM parsed
