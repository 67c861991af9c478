-- The rows from the cut on, and hourly counts of those before it.
WITH stored AS (
    SELECT 'created_pages' AS table_name, * FROM created_pages
    UNION ALL BY NAME
    SELECT 'for_user' AS table_name, * FROM for_user
), marked AS (
    SELECT *, created_at < TIMESTAMPTZ '2025-03-07 00:00:00+00' AS is_folded FROM stored
)
SELECT table_name, is_folded, domain, if(is_folded, NULL, page_id) AS page_id, user_id,
       if(is_folded, date_trunc('hour', created_at), created_at) AS created_at, user_is_bot, user_text,
       if(is_folded, NULL, page_title) AS page_title, count(*) AS number_of_pages
FROM marked
GROUP BY ALL
