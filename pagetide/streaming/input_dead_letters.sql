-- The faulty raw messages, with the first reason that applies.
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN (page_id IS NULL AND (doc ->> '$.page_id') IS NOT NULL)
              OR (user_id IS NULL AND (doc ->> '$.performer.user_id') IS NOT NULL)
              OR (user_is_bot IS NULL AND (doc ->> '$.performer.user_is_bot') IS NOT NULL) THEN 'wrong_type'
            WHEN page_id IS NULL THEN 'no_page_id'
            WHEN domain IS NULL THEN 'no_domain'
            WHEN created_at IS NULL THEN 'bad_time' END AS reason,
       msg_value
FROM raw_events
WHERE reason IS NOT NULL
