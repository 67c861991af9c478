-- The first page of every streamed user who is not stored.
SELECT user_id, created_at AS first_created_at, domain, page_id
FROM typed_records ANTI JOIN for_user USING (user_id)
WHERE user_id IS NOT NULL AND domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, domain, page_id) = 1
