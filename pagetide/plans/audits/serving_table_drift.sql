-- Pages that one table has and another lacks or has differently.
SELECT DISTINCT 'not_in_domain_pages' AS issue, domain, page_id
FROM created_pages ANTI JOIN domain_pages USING (domain, page_id)
UNION ALL
SELECT 'not_in_created_pages', domain, page_id
FROM domain_pages ANTI JOIN created_pages USING (domain, page_id, created_at)
WHERE created_at IS NOT NULL
UNION ALL
SELECT 'not_in_for_user', domain, page_id
FROM domain_pages ANTI JOIN for_user USING (user_id, page_id, created_at)
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
UNION ALL
SELECT 'title_differs', domain, page_id
FROM domain_pages JOIN for_user USING (user_id, page_id, created_at)
WHERE domain_pages.page_title IS DISTINCT FROM for_user.page_title
