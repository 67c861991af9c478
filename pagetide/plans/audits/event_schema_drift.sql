-- Every member path and JSON type in the raw events.
WITH RECURSIVE members (arrival, msg_time, field_path, content) AS (
    SELECT arrival, msg_time, NULL::VARCHAR, doc FROM raw_events
    UNION ALL
    SELECT arrival, msg_time, concat_ws('.', field_path, member.key), coalesce(member.value, 'null')
    FROM (FROM members WHERE json_type(content) = 'OBJECT'), json_each(content) AS member
)
SELECT field_path,
       CASE WHEN json_type(content) = 'VARCHAR' THEN 'string'
            WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(content)) END AS json_type,
       regexp_full_match(field_path, concat_ws('|',
           '\$schema|database|page_id|page_title|page_namespace|page_is_redirect|comment|parsedcomment|dt',
           'rev_id|rev_timestamp|rev_sha1|rev_minor_edit|rev_len|rev_content_model|rev_content_format',
           'meta(\.(uri|request_id|id|dt|domain|stream|topic|partition|offset))?',
           'performer(\.(user_text|user_groups|user_is_bot|user_id|user_registration_dt|user_edit_count))?',
           'rev_slots(\.main(\.(rev_slot_content_model|rev_slot_sha1|rev_slot_size|rev_slot_origin_rev_id))?)?'
       )) AS is_declared,
       count(DISTINCT arrival) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM members
WHERE field_path IS NOT NULL
GROUP BY ALL
