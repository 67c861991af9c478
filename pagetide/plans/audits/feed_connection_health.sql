-- Each connection's lines by kind.
WITH marked AS (
    SELECT *, event_id IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY event_id) AS is_replay
    FROM (SELECT *, doc ->> '$.meta.id' AS event_id FROM classified_lines)
)
SELECT connection_id, min(received_at) AS opened_at, max(received_at) AS closed_at, count(*) AS line_count,
       count(*) FILTER (kind = 'ignored') AS ignored_lines,
       count(*) FILTER (kind = 'invalid') AS invalid_lines,
       count(*) FILTER (kind = 'dropped') AS dropped_lines,
       count(*) FILTER (kind = 'published') AS published_lines,
       count(*) FILTER (is_replay) AS replayed_lines
FROM marked
GROUP BY connection_id
