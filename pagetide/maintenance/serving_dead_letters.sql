-- The key columns that each message lacks for each table.
SELECT msg_partition, msg_offset, table_name,
       CASE WHEN is_object THEN 'null_key' ELSE 'malformed' END AS reason,
       list_filter(key_columns, lambda name: CASE name WHEN 'domain' THEN domain IS NULL
                                                       WHEN 'page_id' THEN page_id IS NULL
                                                       WHEN 'user_id' THEN user_id IS NULL
                                                       ELSE created_at IS NULL END) AS missing_columns
FROM typed_records, (
    VALUES ('created_pages', ['domain', 'page_id', 'created_at']),
           ('for_user', ['user_id', 'page_id', 'created_at']),
           ('domain_pages', ['domain', 'page_id'])
) AS layouts (table_name, key_columns)
WHERE len(missing_columns) > 0
