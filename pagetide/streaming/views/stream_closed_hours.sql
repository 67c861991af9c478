-- The closed hours when the whole topic is one batch, in which no record is too late.
WITH used AS (
    SELECT DISTINCT domain, page_id, created_at, date_trunc('hour', created_at) AS hour_start
    FROM typed_records
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at <= msg_time
)
SELECT hour_start, domain, count(*) AS number_of_pages
FROM used
WHERE hour_start + INTERVAL 2 HOUR <= (SELECT max(created_at) FROM used)
GROUP BY ALL
