-- The twenty busiest users of the example request's window, with their titles.
SELECT user_id, user_text AS user_name, '2025-03-09 12:32:00' AS start_time, '2025-03-09 18:32:00' AS end_time,
       list(page_title ORDER BY created_at, page_id) AS pages, count(*) AS number_of_pages
FROM for_user
WHERE created_at >= TIMESTAMPTZ '2025-03-09 12:32:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:32:00+00'
GROUP BY user_id, user_text
ORDER BY number_of_pages DESC, user_id, user_text NULLS FIRST
LIMIT 20
