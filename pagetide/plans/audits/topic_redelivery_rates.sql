-- Messages and repeated values per topic, partition and day.
WITH marked AS (
    SELECT *, msg_value IS NOT NULL AND row_number() OVER (
               PARTITION BY topic_name, msg_value ORDER BY msg_time, msg_partition, msg_offset
           ) > 1 AS is_repeat
    FROM (SELECT 'input' AS topic_name, * FROM input_topic UNION ALL SELECT 'processed', * FROM processed_topic)
)
SELECT topic_name, msg_partition, msg_time::DATE AS msg_date, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (is_repeat) AS repeats, repeats / messages AS repeat_share
FROM marked
GROUP BY topic_name, msg_partition, msg_date
