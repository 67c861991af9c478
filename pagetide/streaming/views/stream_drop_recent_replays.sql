-- The distinct records when the whole topic is one batch, in which none is forgotten.
SELECT DISTINCT domain, page_id, created_at, page_title, user_is_bot, user_id, user_text
FROM typed_records
WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
