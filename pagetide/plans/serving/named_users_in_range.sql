-- Creations per user and name in the example range.
SELECT user_id, user_text AS user_name, count(*) AS number_of_pages
FROM for_user
WHERE created_at BETWEEN TIMESTAMPTZ '2025-03-05 00:00:00+00' AND TIMESTAMPTZ '2025-03-08 00:00:00+00'
GROUP BY ALL
