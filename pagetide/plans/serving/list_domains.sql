-- The domains that have pages.
SELECT DISTINCT domain FROM domain_pages
