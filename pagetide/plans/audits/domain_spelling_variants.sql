-- The spellings of a domain other than its most common one.
SELECT domain, number_of_pages,
       first_value(domain) OVER (alike ORDER BY number_of_pages DESC, domain) AS usual_spelling,
       (sum(number_of_pages) OVER alike)::BIGINT AS pages_in_any_spelling
FROM (SELECT domain, count(*) AS number_of_pages FROM domain_pages GROUP BY domain)
WINDOW alike AS (PARTITION BY lower(trim(domain, ' ')))
QUALIFY domain <> usual_spelling
