-- The last raw event of every key of the three tables.
WITH source AS (SELECT * REPLACE (page_id::VARCHAR AS page_id, user_id::VARCHAR AS user_id) FROM raw_events)
SELECT 'created_pages' AS table_name, domain, page_id, NULL::VARCHAR AS user_id, created_at, user_is_bot,
       NULL::VARCHAR AS user_text, NULL::VARCHAR AS page_title
FROM source
WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY domain, page_id, created_at)
UNION ALL
SELECT 'for_user', NULL, page_id, user_id, created_at, NULL, user_text, page_title
FROM source
WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY user_id, page_id, created_at)
UNION ALL
SELECT 'domain_pages', domain, page_id, user_id, created_at, NULL, NULL, page_title
FROM source
WHERE domain IS NOT NULL AND page_id IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY domain, page_id)
