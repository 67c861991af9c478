-- What three runs read, and the size of the tables after each.
WITH messages AS (
    SELECT *, CASE WHEN msg_time < TIMESTAMPTZ '2025-03-06 12:00:00+00' THEN 1 ELSE 2 END AS read_in
    FROM raw_events
)
SELECT run_no,
       count(*) FILTER (read_in = run_no) AS messages_read,
       count(DISTINCT (domain, page_id, created_at))
           FILTER (domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL) AS created_pages_rows,
       count(DISTINCT (user_id, page_id, created_at))
           FILTER (user_id IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL) AS for_user_rows,
       count(DISTINCT (domain, page_id)) FILTER (domain IS NOT NULL AND page_id IS NOT NULL) AS domain_pages_rows
FROM (VALUES (1), (2), (3)) AS runs (run_no)
LEFT JOIN messages ON read_in <= run_no
GROUP BY run_no
