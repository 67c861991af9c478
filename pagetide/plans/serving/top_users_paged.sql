-- The twenty busiest users' titles, a thousand to a row.
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, user_text) AS number_of_pages,
           (row_number() OVER (PARTITION BY user_id, user_text ORDER BY created_at, page_id) + 999) // 1000 AS part_no
    FROM for_user
    WHERE created_at >= TIMESTAMPTZ '2025-03-09 12:32:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:32:00+00'
)
SELECT user_id, user_text AS user_name, '2025-03-09 12:32:00' AS start_time, '2025-03-09 18:32:00' AS end_time,
       part_no, list(page_title ORDER BY created_at, page_id) AS pages, number_of_pages
FROM numbered
GROUP BY user_id, user_text, part_no, number_of_pages
QUALIFY dense_rank() OVER (ORDER BY number_of_pages DESC, user_id, user_text NULLS FIRST) <= 20
