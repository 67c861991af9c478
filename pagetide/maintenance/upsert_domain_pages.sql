-- The stored pages with the topic's records upserted.
SELECT domain, page_id, user_id, page_title, created_at
FROM (
    SELECT domain, page_id, user_id, page_title, created_at, 0 AS arrival FROM domain_pages
    UNION ALL
    SELECT domain, page_id, user_id, page_title, created_at, arrival FROM typed_records
)
WHERE domain IS NOT NULL AND page_id IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY domain, page_id)
