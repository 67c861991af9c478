-- Each user's rows, split at pauses of thirty minutes or more.
WITH marked AS (
    SELECT user_id, created_at,
           created_at >= lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS paused
    FROM for_user
), numbered AS (
    SELECT *, 1 + count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
    FROM marked
)
SELECT user_id, session_no::INT AS session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS number_of_pages
FROM numbered
GROUP BY ALL
