-- Every declared field of the raw events. A number or flag is cast from its JSON text, so a quoted one fails.
SELECT msg_partition, msg_offset, created_at::DATE AS event_date,
       doc ->> '$."$schema"' AS schema_uri,
       CASE WHEN json_type(doc, '$.meta') = 'OBJECT' THEN {
           uri: doc ->> '$.meta.uri',
           request_id: doc ->> '$.meta.request_id',
           id: doc ->> '$.meta.id',
           dt: sent,
           domain: domain,
           stream: doc ->> '$.meta.stream',
           topic: doc ->> '$.meta.topic',
           partition: TRY_CAST((doc -> '$.meta.partition')::VARCHAR AS INT),
           "offset": TRY_CAST((doc -> '$.meta.offset')::VARCHAR AS BIGINT)
       } END AS meta,
       doc ->> '$.database' AS database,
       page_id,
       page_title,
       TRY_CAST((doc -> '$.page_namespace')::VARCHAR AS INT) AS page_namespace,
       TRY_CAST((doc -> '$.rev_id')::VARCHAR AS BIGINT) AS rev_id,
       doc ->> '$.rev_timestamp' AS rev_timestamp,
       doc ->> '$.rev_sha1' AS rev_sha1,
       TRY_CAST((doc -> '$.rev_minor_edit')::VARCHAR AS BOOLEAN) AS rev_minor_edit,
       TRY_CAST((doc -> '$.rev_len')::VARCHAR AS INT) AS rev_len,
       doc ->> '$.rev_content_model' AS rev_content_model,
       doc ->> '$.rev_content_format' AS rev_content_format,
       CASE WHEN json_type(doc, '$.performer') = 'OBJECT' THEN {
           user_text: user_text,
           user_groups: CASE WHEN json_type(doc, '$.performer.user_groups') = 'ARRAY'
                             THEN doc ->> '$.performer.user_groups[*]' END,
           user_is_bot: user_is_bot,
           user_id: user_id,
           user_registration_dt: doc ->> '$.performer.user_registration_dt',
           user_edit_count: TRY_CAST((doc -> '$.performer.user_edit_count')::VARCHAR AS INT)
       } END AS performer,
       TRY_CAST((doc -> '$.page_is_redirect')::VARCHAR AS BOOLEAN) AS page_is_redirect,
       doc ->> '$.comment' AS comment,
       doc ->> '$.parsedcomment' AS parsedcomment,
       doc ->> '$.dt' AS dt,
       CASE WHEN json_type(doc, '$.rev_slots') = 'OBJECT' THEN {
           main: CASE WHEN json_type(doc, '$.rev_slots.main') = 'OBJECT' THEN {
               rev_slot_content_model: doc ->> '$.rev_slots.main.rev_slot_content_model',
               rev_slot_sha1: doc ->> '$.rev_slots.main.rev_slot_sha1',
               rev_slot_size: TRY_CAST((doc -> '$.rev_slots.main.rev_slot_size')::VARCHAR AS INT),
               rev_slot_origin_rev_id: TRY_CAST((doc -> '$.rev_slots.main.rev_slot_origin_rev_id')::VARCHAR AS BIGINT)
           } END
       } END AS rev_slots
FROM raw_events
WHERE json_type(doc) = 'OBJECT'
