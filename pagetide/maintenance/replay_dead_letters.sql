-- The messages that are sound once quoted ids and flags are read, and whether each is its page's last write.
WITH as_sent AS (
    SELECT *, doc ->> '$.page_id' AS page_text, doc ->> '$.performer.user_id' AS id_text,
           doc ->> '$.performer.user_is_bot' AS flag_text
    FROM raw_events
), judged AS (
    SELECT *,
           (page_id IS NULL OR (user_id IS NULL AND id_text IS NOT NULL)
                OR (user_is_bot IS NULL AND flag_text IS NOT NULL))
           AND TRY_CAST(page_text AS BIGINT)::VARCHAR = page_text
           AND (id_text IS NULL OR TRY_CAST(id_text AS BIGINT)::VARCHAR = id_text)
           AND (flag_text IS NULL OR flag_text IN ('true', 'false'))
           AND domain IS NOT NULL AND created_at IS NOT NULL AS is_recovered
    FROM as_sent
)
SELECT msg_partition, msg_offset, domain, created_at, page_text AS page_id, page_title,
       flag_text = 'true' AS user_is_bot, id_text AS user_id, user_text,
       arrival = max(arrival) OVER (PARTITION BY domain, if(is_recovered, page_text, judged.page_id::VARCHAR))
           AS is_current
FROM judged
QUALIFY is_recovered
