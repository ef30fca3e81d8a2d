-- Launches per crew member (bare id or object with a crew string) and the roles given.
WITH members AS (
    SELECT l.id AS launch_id,
           CASE WHEN json_type(c.value) = 'VARCHAR' THEN json_extract_string(c.value, '$')
                WHEN json_type(c.value, '$.crew') = 'VARCHAR' THEN json_extract_string(c.value, '$.crew') END AS crew_id,
           CASE WHEN json_type(c.value, '$.role') = 'VARCHAR' THEN json_extract_string(c.value, '$.role') END AS role
    FROM launch_records l, json_each(json_extract(l.launch_data, '$.crew')) c
)
SELECT crew_id, COUNT(DISTINCT launch_id)::BIGINT AS launches,
       list_sort(COALESCE(list_distinct(list(role) FILTER (WHERE role IS NOT NULL)), [])) AS roles
FROM members
WHERE crew_id IS NOT NULL
GROUP BY crew_id
