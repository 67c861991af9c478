-- Events and creators by domain and account age.
SELECT domain,
       CASE WHEN user_id IS NULL THEN 'anonymous'
            WHEN (created_at >= user_registration_dt) IS NOT TRUE THEN 'unknown'
            WHEN created_at < user_registration_dt + INTERVAL 1 DAY THEN 'first_day'
            WHEN created_at < user_registration_dt + INTERVAL 30 DAY THEN 'first_month'
            WHEN created_at < user_registration_dt + INTERVAL 365 DAY THEN 'first_year'
            ELSE 'older' END AS age_band,
       count(*) AS number_of_pages, count(DISTINCT user_id) AS creators
FROM (SELECT DISTINCT event_id, domain, created_at, performer.* FROM page_events)
WHERE domain IS NOT NULL
GROUP BY ALL
