-- The rows that each serving table lacks by the evidence of the other two.
WITH lost AS (
    SELECT domain, page_id, max(created_at) AS created_at
    FROM created_pages ANTI JOIN domain_pages USING (domain, page_id)
    GROUP BY ALL
), sole AS (
    SELECT * FROM for_user QUALIFY count(*) OVER (PARTITION BY page_id, created_at) = 1
)
SELECT 'created_pages' AS table_name, domain, page_id, NULL::VARCHAR AS user_id, created_at,
       NULL::BOOLEAN AS user_is_bot, NULL::VARCHAR AS user_text, NULL::VARCHAR AS page_title
FROM domain_pages ANTI JOIN created_pages USING (domain, page_id, created_at)
WHERE created_at IS NOT NULL
UNION ALL
SELECT 'for_user', NULL, page_id, user_id, created_at, NULL, NULL, page_title
FROM domain_pages ANTI JOIN for_user USING (user_id, page_id, created_at)
WHERE created_at IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, page_id, created_at ORDER BY domain) = 1
UNION ALL
SELECT 'domain_pages', domain, page_id, user_id, created_at, NULL, NULL, page_title
FROM lost LEFT JOIN sole USING (page_id, created_at)
