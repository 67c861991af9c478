-- The raw events that have an id, with the fields that the analyses read.
SELECT doc ->> '$.meta.id' AS event_id, domain, created_at, page_id, page_title,
       TRY_CAST((doc -> '$.page_namespace')::VARCHAR AS INT) AS page_namespace,
       TRY_CAST((doc -> '$.page_is_redirect')::VARCHAR AS BOOLEAN) AS page_is_redirect,
       TRY_CAST((doc -> '$.rev_id')::VARCHAR AS BIGINT) AS rev_id,
       doc ->> '$.rev_sha1' AS rev_sha1,
       TRY_CAST((doc -> '$.rev_len')::VARCHAR AS INT) AS rev_len,
       TRY_CAST((doc -> '$.rev_minor_edit')::VARCHAR AS BOOLEAN) AS rev_minor_edit,
       doc ->> '$.rev_content_model' AS rev_content_model,
       doc ->> '$.comment' AS rev_comment,
       CASE WHEN json_type(doc, '$.performer') = 'OBJECT' THEN {
           user_text: user_text,
           user_groups: CASE WHEN json_type(doc, '$.performer.user_groups') = 'ARRAY'
                             THEN doc ->> '$.performer.user_groups[*]' END,
           user_is_bot: user_is_bot,
           user_id: user_id,
           user_registration_dt:
               date_trunc('millisecond', TRY_CAST(doc ->> '$.performer.user_registration_dt' AS TIMESTAMPTZ)),
           user_edit_count: TRY_CAST((doc -> '$.performer.user_edit_count')::VARCHAR AS INT)
       } END AS performer
FROM raw_events
WHERE event_id IS NOT NULL
