-- Events by domain, namespace and content model.
SELECT domain, page_namespace, rev_content_model, count(*) AS number_of_pages,
       count(*) FILTER (page_is_redirect) AS redirects,
       count(*) FILTER (performer.user_is_bot) AS created_by_bots,
       coalesce(sum(rev_len) FILTER (page_is_redirect IS NOT TRUE), 0)::BIGINT AS content_bytes,
       avg(rev_len) FILTER (page_is_redirect IS NOT TRUE) AS mean_content_bytes
FROM (SELECT DISTINCT * FROM page_events)
GROUP BY domain, page_namespace, rev_content_model
