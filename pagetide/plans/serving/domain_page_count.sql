-- The example domain's page count.
SELECT 'media.lorevane.example' AS domain, count(*) AS number_of_pages
FROM domain_pages
WHERE domain_pages.domain = 'media.lorevane.example'
