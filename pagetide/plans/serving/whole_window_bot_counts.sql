-- Bot creations per domain over six whole hours.
SELECT '12:00' AS time_start, '18:00' AS time_end, domain, count(*) AS created_by_bots
FROM created_pages
WHERE user_is_bot
  AND created_at >= TIMESTAMPTZ '2025-03-09 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:00:00+00'
GROUP BY domain
