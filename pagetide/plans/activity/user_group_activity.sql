-- Events and creators by domain and user group.
WITH events AS (
    SELECT domain, performer.user_id, list_distinct(performer.user_groups) AS listed,
           count(*) OVER (PARTITION BY domain) AS domain_events
    FROM (SELECT DISTINCT * FROM page_events)
    WHERE domain IS NOT NULL
)
SELECT domain, user_group, count(*) AS number_of_pages, count(DISTINCT user_id) AS creators,
       count(*) / domain_events AS domain_share
FROM (SELECT *, unnest(CASE WHEN len(listed) > 0 THEN listed ELSE [NULL] END) AS user_group FROM events)
GROUP BY domain, user_group, domain_events
