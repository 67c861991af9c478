-- Every user's current pages from the example range.
SELECT user_id,
       list({page_id: page_id, page_title: page_title} ORDER BY created_at, page_id, domain) AS pages,
       count(*) AS number_of_pages
FROM domain_pages
WHERE created_at BETWEEN TIMESTAMPTZ '2025-03-05 00:00:00+00' AND TIMESTAMPTZ '2025-03-08 00:00:00+00'
GROUP BY user_id
