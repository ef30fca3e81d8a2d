-- Chosen pages that landed after the first chosen page of a later fetch run.
WITH chosen AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY fetch_run, page_no ORDER BY landed_at, page_uid) AS rn
        FROM landed_pages) WHERE rn = 1
), runs AS (
    SELECT fetch_run, MIN(fetched_at) AS first_fetched, MIN(landed_at) AS first_landed
    FROM chosen GROUP BY fetch_run
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (ORDER BY first_fetched, fetch_run) AS run_seq FROM runs
), overtaken AS (
    SELECT c.fetch_run, c.page_no, c.landed_at,
           (SELECT COUNT(*) FROM ordered later
            WHERE later.run_seq > o.run_seq AND later.first_landed < c.landed_at) AS overtaken_by
    FROM chosen c JOIN ordered o ON o.fetch_run = c.fetch_run
)
SELECT fetch_run, page_no, landed_at, overtaken_by::BIGINT AS overtaken_by
FROM overtaken
WHERE overtaken_by > 0
