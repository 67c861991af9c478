-- The pages of every requested user.
SELECT user_id, domain, page_id, page_title AS page_name, page_id IS NOT NULL AS is_found, requests
FROM (SELECT lookup_value AS user_id, count(*) AS requests FROM lookup_requests WHERE lookup_by = 'user_id' GROUP BY ALL)
LEFT JOIN domain_pages USING (user_id)
