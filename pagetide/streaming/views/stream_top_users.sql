-- The top twenty in the window of the newest message.
WITH bounds AS (
    SELECT date_trunc('hour', max(msg_time)) - INTERVAL 7 HOUR AS window_start,
           date_trunc('hour', max(msg_time)) - INTERVAL 1 HOUR AS window_end
    FROM processed_topic
), creations AS (
    FROM typed_records, bounds
    WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND created_at >= window_start AND created_at < window_end
    QUALIFY arrival = max(arrival) OVER (PARTITION BY user_id, page_id, created_at)
)
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id, user_text NULLS FIRST)::INT AS user_rank,
       user_id, user_text AS user_name, count(*) AS number_of_pages, window_start, window_end
FROM creations
GROUP BY user_id, user_text, window_start, window_end
QUALIFY user_rank <= 20
