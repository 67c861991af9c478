-- Pages per user in every saved range.
SELECT range_id, user_id, count(*) AS number_of_pages,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM range_requests
JOIN domain_pages ON created_at BETWEEN start_date AND end_date
GROUP BY ALL
