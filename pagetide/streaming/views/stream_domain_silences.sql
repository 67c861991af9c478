-- Gaps of over an hour between a domain's creations, or since its last.
SELECT domain, created_at AS silent_from,
       lead(created_at) OVER (PARTITION BY domain ORDER BY created_at) AS silent_until
FROM (SELECT DISTINCT domain, created_at FROM typed_records WHERE domain IS NOT NULL AND created_at IS NOT NULL)
QUALIFY coalesce(silent_until, max(created_at) OVER ()) > silent_from + INTERVAL 1 HOUR
