-- Pages and bot pages per domain in every whole hour's window.
SELECT date_trunc('hour', created_at) + to_hours(later) AS report_hour, domain, count(*) AS number_of_pages,
       count(*) FILTER (user_is_bot) AS created_by_bots, created_by_bots / number_of_pages AS bot_share
FROM created_pages, range(2, 8) AS hours (later)
GROUP BY report_hour, domain
