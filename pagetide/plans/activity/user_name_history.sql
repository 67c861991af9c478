-- Each user's runs of rows under one name.
WITH marked AS (
    SELECT *, user_text IS DISTINCT FROM lag(user_text) OVER by_time AS is_change
    FROM for_user
    WHERE user_text IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY created_at, page_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY user_id ORDER BY created_at, page_id)::INT AS period_no
    FROM marked
)
SELECT user_id, period_no, user_text AS user_name, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY user_id ORDER BY period_no) AS valid_to,
       count(*) AS number_of_pages
FROM numbered
GROUP BY user_id, period_no, user_text
