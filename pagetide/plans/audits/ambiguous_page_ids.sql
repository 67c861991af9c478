-- Page ids under two or more domains.
SELECT page_id, count(DISTINCT domain) AS domain_count, list(domain ORDER BY domain) AS domains,
       count(DISTINCT page_title) AS distinct_titles
FROM domain_pages
GROUP BY page_id
HAVING domain_count > 1
