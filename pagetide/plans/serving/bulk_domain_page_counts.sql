-- The page count for every domain lookup.
SELECT request_id, lookup_value AS domain,
       (SELECT count(*) FROM domain_pages AS page WHERE page.domain = lookup_value) AS number_of_pages
FROM lookup_requests
WHERE lookup_by = 'domain'
