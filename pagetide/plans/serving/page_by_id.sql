-- The example page id's match in the lowest domain.
SELECT page_id, page_title FROM domain_pages WHERE page_id = '4242' ORDER BY domain LIMIT 1
