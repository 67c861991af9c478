-- Each hour's creations as known one hour after its end, and in the end.
WITH creations AS (
    SELECT date_trunc('hour', created_at) AS hour_start, min(msg_time) AS known_at
    FROM typed_records
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY domain, page_id, created_at
)
SELECT hour_start, count(*) FILTER (known_at <= hour_start + INTERVAL 2 HOUR) AS first_reported_pages,
       count(*) AS final_pages, max(known_at) AS settled_at, first_reported_pages / final_pages AS completeness
FROM creations
GROUP BY hour_start
