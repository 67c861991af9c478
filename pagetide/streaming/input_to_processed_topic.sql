-- Each raw message's flat record, without its null fields.
SELECT msg_partition, msg_offset,
       '{' || concat_ws(',',
           '"domain":' || to_json(domain),
           '"created_at":' || to_json(sent),
           '"page_id":' || page_id,
           '"page_title":' || to_json(page_title),
           '"user_is_bot":' || user_is_bot,
           '"user_id":' || user_id,
           '"user_text":' || to_json(user_text)
       ) || '}' AS processed_json
FROM raw_events
