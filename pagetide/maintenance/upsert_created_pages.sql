-- The stored creations with the topic's records upserted.
SELECT domain, page_id, created_at, user_is_bot
FROM (
    SELECT domain, page_id, created_at, user_is_bot, 0 AS arrival FROM created_pages
    UNION ALL
    SELECT domain, page_id, created_at, user_is_bot, arrival FROM typed_records
)
WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY domain, page_id, created_at)
