-- The writes that differ from the state of their page just before.
WITH writes AS (
    SELECT domain, page_id, user_id, page_title, created_at, 0 AS arrival FROM domain_pages
    UNION ALL BY NAME
    SELECT * FROM typed_records WHERE domain IS NOT NULL AND page_id IS NOT NULL
)
SELECT msg_partition, msg_offset, domain, page_id,
       CASE WHEN row_number() OVER page = 1 THEN 'insert' ELSE 'update' END AS change_type,
       lag(user_id) OVER page AS old_user_id,
       lag(page_title) OVER page AS old_page_title,
       lag(created_at) OVER page AS old_created_at,
       user_id AS new_user_id, page_title AS new_page_title, created_at AS new_created_at
FROM writes
WINDOW page AS (PARTITION BY domain, page_id ORDER BY arrival)
QUALIFY arrival > 0 AND (
    change_type = 'insert' OR old_user_id IS DISTINCT FROM user_id
    OR old_page_title IS DISTINCT FROM page_title OR old_created_at IS DISTINCT FROM created_at
)
