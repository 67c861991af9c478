-- The processed topic as typed records, numbered in order of arrival.
SELECT msg_time, msg_partition, msg_offset,
       row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS arrival,
       json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       doc ->> '$.domain' AS domain,
       doc ->> '$.page_id' AS page_id,
       doc ->> '$.created_at' AS sent,
       CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN date_trunc('millisecond', TRY_CAST(sent AS TIMESTAMPTZ)) END AS created_at,
       doc ->> '$.page_title' AS page_title,
       CASE doc ->> '$.user_is_bot' WHEN 'true' THEN true WHEN 'false' THEN false END AS user_is_bot,
       doc ->> '$.user_id' AS user_id,
       doc ->> '$.user_text' AS user_text
FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS doc FROM processed_topic)
