-- The rows of pages with several creation times, newest first.
SELECT domain, page_id, created_at, user_is_bot, row_number() OVER newest_first::INT AS recency,
       lead(created_at) OVER newest_first AS previous_created_at
FROM created_pages
WINDOW newest_first AS (PARTITION BY domain, page_id ORDER BY created_at DESC)
QUALIFY count(*) OVER (PARTITION BY domain, page_id) > 1
