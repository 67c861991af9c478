-- The input topic with each event's record fields, numbered in order of arrival.
SELECT msg_time, msg_partition, msg_offset, msg_value, doc,
       row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS arrival,
       doc ->> '$.meta.domain' AS domain,
       doc ->> '$.meta.dt' AS sent,
       CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN date_trunc('millisecond', TRY_CAST(sent AS TIMESTAMPTZ)) END AS created_at,
       CASE WHEN json_type(doc, '$.page_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.page_id' AS BIGINT) END AS page_id,
       doc ->> '$.page_title' AS page_title,
       CASE WHEN json_type(doc, '$.performer.user_is_bot') = 'BOOLEAN'
            THEN (doc ->> '$.performer.user_is_bot') = 'true' END AS user_is_bot,
       CASE WHEN json_type(doc, '$.performer.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.performer.user_id' AS BIGINT) END AS user_id,
       doc ->> '$.performer.user_text' AS user_text
FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS doc FROM input_topic)
