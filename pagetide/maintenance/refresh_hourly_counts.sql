-- The hourly groups whose count differs once the topic is upserted.
WITH writes AS (
    SELECT *, arrival = max(arrival) OVER (PARTITION BY domain, page_id, created_at) AS is_current
    FROM (
        SELECT domain, page_id, created_at, user_is_bot, 0 AS arrival FROM created_pages
        UNION ALL
        SELECT domain, page_id, created_at, user_is_bot, arrival FROM typed_records
    )
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT date_trunc('hour', created_at) AS hour_start, domain, user_is_bot,
       count(*) FILTER (arrival = 0) AS pages_before, count(*) FILTER (is_current) AS pages_after
FROM writes
GROUP BY ALL
HAVING pages_before <> pages_after
