-- The feed's lines with their payload and their kind.
SELECT *,
       CASE WHEN starts_with(line_text, 'data: ') THEN line_text[7:] END AS payload,
       CASE WHEN json_valid(payload) THEN json(payload) END AS doc,
       CASE WHEN payload IS NULL THEN 'ignored'
            WHEN NOT json_valid(payload) THEN 'invalid'
            WHEN doc::VARCHAR IN ('null', 'false', '""', '[]', '{}') THEN 'dropped'
            WHEN TRY_CAST(payload AS DOUBLE) = 0 THEN 'dropped'
            ELSE 'published' END AS kind
FROM feed_lines
