-- The non-bot report over the feed, the highest line winning per creation.
WITH events AS (
    SELECT line_id,
       doc ->> '$.meta.domain' AS domain,
       doc ->> '$.meta.dt' AS sent,
       CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN date_trunc('millisecond', TRY_CAST(sent AS TIMESTAMPTZ)) END AS created_at,
       CASE WHEN json_type(doc, '$.page_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.page_id' AS BIGINT) END AS page_id,
       (doc -> '$.performer.user_is_bot')::VARCHAR AS flag
    FROM classified_lines
), creations AS (
    FROM events
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY domain, page_id, created_at)
)
SELECT strftime(created_at, '%Y-%m-%d %H:00:00') AS time_start,
       strftime(created_at + INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') AS time_end,
       domain, count(*) AS number_of_pages
FROM creations
WHERE flag = 'false'
  AND created_at >= TIMESTAMPTZ '2025-03-09 12:32:00+00' AND created_at < TIMESTAMPTZ '2025-03-09 18:32:00+00'
GROUP BY ALL
