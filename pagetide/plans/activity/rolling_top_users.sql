-- The top twenty of every whole hour's window.
SELECT report_hour,
       row_number() OVER (
           PARTITION BY report_hour ORDER BY number_of_pages DESC, user_id, user_name NULLS FIRST
       )::INT AS user_rank,
       user_id, user_name, number_of_pages
FROM (
    SELECT date_trunc('hour', created_at) + to_hours(later) AS report_hour, user_id, user_text AS user_name,
           count(*) AS number_of_pages
    FROM for_user, range(2, 8) AS hours (later)
    GROUP BY ALL
)
QUALIFY user_rank <= 20
