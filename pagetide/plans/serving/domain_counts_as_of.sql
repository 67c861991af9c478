-- The distinct pages known at the moment of every domain lookup.
WITH known AS (
    SELECT domain, page_id, min(since) AS since
    FROM (
        SELECT domain, page_id, TIMESTAMPTZ '-infinity' AS since FROM domain_pages
        UNION ALL
        SELECT domain, page_id, msg_time FROM typed_records
    )
    GROUP BY ALL
)
SELECT request_id, lookup_value AS domain, requested_at, count(page_id) AS number_of_pages
FROM lookup_requests
LEFT JOIN known ON known.domain = lookup_value AND since <= requested_at
WHERE lookup_by = 'domain'
GROUP BY request_id, lookup_value, requested_at
