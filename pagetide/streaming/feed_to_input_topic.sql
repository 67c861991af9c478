-- The payloads that are published.
SELECT line_id, received_at, payload FROM classified_lines WHERE kind = 'published'
