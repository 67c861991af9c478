-- Stored and newly streamed pages per domain.
WITH known AS (
    SELECT domain, page_id, bool_or(is_stored) AS is_stored
    FROM (
        SELECT domain, page_id, true AS is_stored FROM domain_pages
        UNION ALL
        SELECT domain, page_id, false FROM typed_records WHERE domain IS NOT NULL AND page_id IS NOT NULL
    )
    GROUP BY domain, page_id
)
SELECT domain, count(*) FILTER (is_stored) AS stored_pages, count(*) FILTER (NOT is_stored) AS new_pages,
       count(*) AS number_of_pages
FROM known
GROUP BY domain
