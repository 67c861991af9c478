-- The whole-hour report on all pages, as one JSON entry per hour.
WITH counts AS (
    SELECT date_trunc('hour', created_at) AS hour_start, domain, count(*) AS pages
    FROM created_pages
    WHERE created_at >= TIMESTAMPTZ '2025-03-09 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:00:00+00'
    GROUP BY ALL
)
SELECT strftime(hour_start, '%H:%M') AS time_start,
       json_object('time_start', time_start, 'time_end', strftime(hour_start + INTERVAL 1 HOUR, '%H:%M'),
                   'statistics', list(json_object(domain, pages) ORDER BY domain))::VARCHAR AS response_json
FROM counts
GROUP BY hour_start
