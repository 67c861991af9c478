-- The store's counts after each run, as if all messages so far were applied at once.
WITH runs (run_no, ends) AS (
    VALUES (1, TIMESTAMPTZ '2025-03-05 00:00:00+00'), (2, TIMESTAMPTZ '2025-03-07 00:00:00+00'),
           (3, TIMESTAMPTZ '2025-03-09 00:00:00+00'), (4, TIMESTAMPTZ 'infinity')
), seen AS (
    SELECT * FROM runs JOIN typed_records ON msg_time < ends WHERE page_id IS NOT NULL
), pages AS (
    SELECT * FROM (SELECT * FROM seen UNION ALL BY NAME SELECT *, 0 AS arrival FROM runs, domain_pages)
    WHERE domain IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY run_no, domain, page_id)
), creations AS (
    SELECT * FROM (SELECT * FROM seen UNION ALL BY NAME SELECT *, 0 AS arrival FROM runs, created_pages)
    WHERE domain IS NOT NULL AND created_at IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY run_no, domain, page_id, created_at)
), by_user AS (
    SELECT run_no, user_id, page_id, created_at FROM seen WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    UNION
    SELECT run_no, user_id, page_id, created_at FROM runs, for_user
)
SELECT run_no, measure, subject, count(*) AS number_of_pages
FROM (
    SELECT run_no, 'domain_pages' AS measure, domain AS subject FROM pages
    UNION ALL
    SELECT run_no, 'user_index', user_id FROM pages WHERE user_id IS NOT NULL
    UNION ALL
    SELECT run_no, 'for_user', user_id FROM by_user
    UNION ALL
    SELECT run_no, CASE user_is_bot WHEN true THEN 'bots' WHEN false THEN 'non_bots' ELSE 'unflagged' END, domain
    FROM creations
)
GROUP BY ALL
