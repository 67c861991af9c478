-- The streamed creations per domain for each of six whole hours.
WITH counts AS (
    SELECT date_trunc('hour', created_at) AS hour_start, domain, count(DISTINCT (page_id, created_at)) AS number_of_pages
    FROM typed_records
    WHERE domain IS NOT NULL AND page_id IS NOT NULL
      AND created_at >= TIMESTAMPTZ '2025-03-09 12:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:00:00+00'
    GROUP BY ALL
)
SELECT strftime(hour_start, '%H:00') AS time_start, strftime(hour_start + INTERVAL 1 HOUR, '%H:00') AS time_end,
       list({domain: domain, number_of_pages: number_of_pages} ORDER BY domain) AS statistics
FROM counts
GROUP BY hour_start
