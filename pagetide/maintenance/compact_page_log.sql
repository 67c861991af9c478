-- The last write of every page, and on which side of the cut it lies.
SELECT domain, page_id, user_id, page_title, created_at, msg_time,
       CASE WHEN msg_time < TIMESTAMPTZ '2025-03-08 00:00:00+00' THEN 'snapshot' ELSE 'log' END AS origin
FROM typed_records
WHERE domain IS NOT NULL AND page_id IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY domain, page_id)
