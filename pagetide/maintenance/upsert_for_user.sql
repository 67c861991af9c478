-- The stored creations by user with the topic's records upserted.
SELECT user_id, page_id, created_at, user_text, page_title
FROM (
    SELECT user_id, page_id, created_at, user_text, page_title, 0 AS arrival FROM for_user
    UNION ALL
    SELECT user_id, page_id, created_at, user_text, page_title, arrival FROM typed_records
)
WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY user_id, page_id, created_at)
