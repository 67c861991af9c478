-- The gaps between the captured offsets of each upstream partition.
WITH seen AS (
    SELECT DISTINCT doc ->> '$.meta.topic' AS source_topic,
           TRY_CAST(doc ->> '$.meta.partition' AS INT) AS source_partition,
           TRY_CAST(doc ->> '$.meta.offset' AS BIGINT) AS source_offset
    FROM classified_lines
    WHERE json_type(doc, '$.meta.topic') = 'VARCHAR'
      AND json_type(doc, '$.meta.partition') IN ('BIGINT', 'UBIGINT')
      AND json_type(doc, '$.meta.offset') IN ('BIGINT', 'UBIGINT')
)
SELECT source_topic, source_partition,
       lag(source_offset) OVER (PARTITION BY source_topic, source_partition ORDER BY source_offset) + 1 AS first_missing,
       source_offset - 1 AS last_missing, source_offset - first_missing AS missing_events
FROM seen
QUALIFY missing_events > 0
