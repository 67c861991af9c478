-- The example user's pages.
SELECT CASE WHEN regexp_full_match(page_id, '\s*[+-]?\d+\s*') THEN TRY_CAST(page_id AS BIGINT) END AS page_id,
       page_title AS page_name
FROM domain_pages
WHERE user_id = '7001'
