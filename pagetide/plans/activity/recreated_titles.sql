-- Titles with more than one page id.
SELECT domain, page_title, count(DISTINCT page_id) AS page_ids, count(DISTINCT performer.user_text) AS creators,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       first(page_id ORDER BY created_at DESC, page_id DESC) AS latest_page_id
FROM page_events
WHERE domain IS NOT NULL AND page_title IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY domain, page_title
HAVING page_ids > 1
