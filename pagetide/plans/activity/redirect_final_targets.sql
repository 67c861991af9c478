-- Outcomes spread backwards from the ends of chains; a redirect that none reaches is in a loop.
WITH RECURSIVE titles AS (
    SELECT domain, page_title, page_is_redirect IS TRUE AS is_redirect,
           replace(regexp_extract_all(rev_comment, '(?s)\[\[(.*?)\]\]', 1)[1], ' ', '_') AS target
    FROM page_events
    WHERE domain IS NOT NULL AND page_title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, page_title ORDER BY created_at DESC NULLS LAST, event_id DESC) = 1
), ends (domain, page_title, outcome, final_title, hops) AS (
    SELECT page.domain, page.page_title,
           CASE WHEN linked.page_title IS NULL THEN 'dead_end' ELSE 'resolved' END,
           linked.page_title, CASE WHEN linked.page_title IS NOT NULL THEN 1 END
    FROM titles AS page
    LEFT JOIN titles AS linked ON linked.domain = page.domain AND linked.page_title = page.target
    WHERE page.is_redirect AND linked.is_redirect IS NOT TRUE
    UNION ALL
    SELECT page.domain, page.page_title, outcome, final_title, hops + 1
    FROM titles AS page
    JOIN ends ON ends.domain = page.domain AND ends.page_title = page.target
    WHERE page.is_redirect
)
SELECT domain, page_title, coalesce(outcome, 'loop') AS outcome, final_title, hops
FROM titles
LEFT JOIN ends USING (domain, page_title)
WHERE is_redirect
