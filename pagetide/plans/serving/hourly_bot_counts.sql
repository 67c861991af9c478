-- Bot creations per hour and domain in the example request's window.
SELECT strftime(created_at, '%Y-%m-%d %H:00:00') AS time_start,
       strftime(created_at + INTERVAL 6 HOUR, '%Y-%m-%d %H:00:00') AS time_end,
       domain, count(*) AS created_by_bots
FROM created_pages
WHERE user_is_bot
  AND created_at >= TIMESTAMPTZ '2025-03-09 12:32:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:32:00+00'
GROUP BY ALL
