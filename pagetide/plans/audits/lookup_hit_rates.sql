-- Requests per kind and day that find a page as typed, or only once tidied.
WITH known AS (
    SELECT 'user_id' AS kind, user_id AS value FROM domain_pages
    UNION SELECT 'page_id', page_id FROM domain_pages
    UNION SELECT 'domain', domain FROM domain_pages
), asked AS (
    SELECT *, regexp_replace(lower(trim(lookup_value, ' ''"')), '^0+(\d)', '\1') AS tidied FROM lookup_requests
)
SELECT lookup_by, requested_at::DATE AS request_date, count(*) AS requests, count(hit.value) AS hits,
       count(near.value) FILTER (hit.value IS NULL) AS near_misses, hits / requests AS hit_rate
FROM asked
LEFT JOIN known AS hit ON hit.kind = lookup_by AND hit.value = lookup_value
LEFT JOIN known AS near ON near.kind = lookup_by AND near.value = tidied
GROUP BY lookup_by, request_date
