-- Creations per hour, domain and last flag.
SELECT date_trunc('hour', created_at) AS hour_start, domain, user_is_bot, count(*) AS number_of_pages
FROM (
    FROM typed_records
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY domain, page_id, created_at)
)
GROUP BY ALL
