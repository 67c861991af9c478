-- The matches of every page-id lookup.
SELECT request_id, lookup_value AS page_id, count(page.domain) AS match_count,
       min(page.domain) AS domain, first(page.page_title ORDER BY page.domain) AS page_title
FROM lookup_requests
LEFT JOIN domain_pages AS page ON page.page_id = lookup_value
WHERE lookup_by = 'page_id'
GROUP BY request_id, lookup_value
