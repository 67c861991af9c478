-- The six-hour bot report as one JSON document.
WITH report AS (
    SELECT '12:00' AS time_start, '18:00' AS time_end, domain, count(*) AS created_by_bots
    FROM created_pages
    WHERE user_is_bot
      AND created_at >= TIMESTAMPTZ '2025-03-09 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:00:00+00'
    GROUP BY domain
)
SELECT time_start,
       json_object('time_start', time_start, 'time_end', time_end, 'statistics',
                   list({domain: domain, created_by_bots: created_by_bots} ORDER BY domain))::VARCHAR AS response_json
FROM report
GROUP BY time_start, time_end
