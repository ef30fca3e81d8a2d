-- Gaps between consecutive launches of each core, by instant.
WITH l AS (
    SELECT id, launch_data, json_extract_string(launch_data, '$.date_utc') AS d FROM launch_records
), t AS (
    SELECT id, launch_data,
           CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches(d, '(Z|[+-]\d{2}:\d{2})$') THEN d ELSE d || 'Z' END AS TIMESTAMPTZ) END AS ts
    FROM l
), f AS (
    SELECT DISTINCT json_extract_string(c.value, '$.core') AS core_id, t.id, ts
    FROM t, json_each(json_extract(t.launch_data, '$.cores')) c
    WHERE ts IS NOT NULL AND json_extract_string(c.value, '$.core') IS NOT NULL
), g AS (
    SELECT core_id, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY core_id ORDER BY ts))) / 1e6 AS gap FROM f
)
SELECT core_id, count(*) AS launches, min(ts) AS first_launch, max(ts) AS last_launch,
       min(gap) AS shortest_gap_seconds, max(gap) AS longest_gap_seconds, avg(gap) AS mean_gap_seconds
FROM g GROUP BY core_id
