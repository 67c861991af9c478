-- Both reports' JSON entries for every hour.
WITH counts AS (
    SELECT user_is_bot, date_trunc('hour', created_at) AS hour_start, domain, count(*) AS pages
    FROM created_pages
    WHERE user_is_bot IS NOT NULL
    GROUP BY ALL
)
SELECT CASE WHEN user_is_bot THEN 'bots' ELSE 'non_bots' END AS report, hour_start,
       json_object(
           'time_start', strftime(hour_start, '%Y-%m-%d %H:00:00'),
           'time_end', strftime(hour_start + to_hours(CASE WHEN user_is_bot THEN 6 ELSE 1 END), '%Y-%m-%d %H:00:00'),
           'statistics', list(CASE WHEN user_is_bot THEN json_object('domain', domain, 'created_by_bots', pages)
                                   ELSE json_object(domain, pages) END ORDER BY domain)
       )::VARCHAR AS response_json
FROM counts
GROUP BY user_is_bot, hour_start
