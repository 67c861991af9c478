-- Rows per day and domain before and after one day's records are upserted.
WITH writes AS (
    SELECT domain, page_id, created_at, user_is_bot, 0 AS arrival FROM created_pages
    UNION ALL
    SELECT domain, page_id, created_at, user_is_bot, arrival
    FROM typed_records
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at::DATE = DATE '2025-03-06'
), repaired AS (
    SELECT *, min(arrival) OVER creation = 0 AS was_stored
    FROM writes
    WINDOW creation AS (PARTITION BY domain, page_id, created_at)
    QUALIFY arrival = max(arrival) OVER creation
)
SELECT created_at::DATE AS created_date, domain, count(*) FILTER (was_stored) AS rows_before,
       count(*) AS rows_after, count(*) FILTER (user_is_bot) AS bot_rows_after
FROM repaired
GROUP BY ALL
