-- All creations per domain, nested by whole hour.
SELECT strftime(hour_start, '%H:00') AS time_start,
       strftime(hour_start + INTERVAL 1 HOUR, '%H:00') AS time_end,
       list({domain: domain, number_of_pages: pages} ORDER BY domain) AS statistics
FROM (
    SELECT date_trunc('hour', created_at) AS hour_start, domain, count(*) AS pages
    FROM created_pages
    WHERE created_at >= TIMESTAMPTZ '2025-03-09 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:00:00+00'
    GROUP BY ALL
)
GROUP BY hour_start
