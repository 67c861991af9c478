-- The difference between the indexes of the stored and of the upserted pages.
WITH upserted AS (
    FROM (
        SELECT domain, page_id, user_id, 0 AS arrival FROM domain_pages
        UNION ALL
        SELECT domain, page_id, user_id, arrival FROM typed_records
    )
    WHERE domain IS NOT NULL AND page_id IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY domain, page_id)
), old_entries (index_name, index_value, domain, page_id) AS (
    SELECT 'user_id', user_id, domain, page_id FROM domain_pages WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'page_id', page_id, domain, page_id FROM domain_pages
), new_entries (index_name, index_value, domain, page_id) AS (
    SELECT 'user_id', user_id, domain, page_id FROM upserted WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'page_id', page_id, domain, page_id FROM upserted
)
SELECT *, 'add' AS index_action FROM (FROM new_entries EXCEPT FROM old_entries)
UNION ALL
SELECT *, 'remove' FROM (FROM old_entries EXCEPT FROM new_entries)
