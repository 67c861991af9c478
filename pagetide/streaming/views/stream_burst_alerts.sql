-- Five-minute windows in which a non-bot created five or more pages.
SELECT user_text, date_trunc('minute', created_at) - to_minutes(earlier) AS window_start,
       count(DISTINCT (domain, page_id)) AS number_of_pages
FROM typed_records, range(5) AS minutes (earlier)
WHERE NOT user_is_bot AND user_text IS NOT NULL
  AND domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
HAVING number_of_pages >= 5
