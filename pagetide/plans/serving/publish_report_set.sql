-- The entries of the three reports, over whole hours and over the exact window.
WITH windows AS (
    SELECT aligned, opens, opens + INTERVAL 6 HOUR AS closes
    FROM (VALUES (true, TIMESTAMPTZ '2025-03-09 12:00:00+00'), (false, TIMESTAMPTZ '2025-03-09 12:32:00+00'))
         AS requests (aligned, opens)
), recent AS (
    SELECT * FROM windows JOIN created_pages ON created_at >= opens AND created_at < closes
), hours AS (
    SELECT aligned, date_trunc('hour', created_at) AS hour_start, domain, count(*) AS pages FROM recent GROUP BY ALL
), bots AS (
    SELECT aligned, opens, closes, domain, count(*) AS pages FROM recent WHERE user_is_bot GROUP BY ALL
), users AS (
    SELECT aligned, opens, closes, user_id, user_text, count(*) AS pages,
           list(page_title ORDER BY created_at, page_id) AS titles
    FROM windows JOIN for_user ON created_at >= opens AND created_at < closes
    GROUP BY ALL
)
SELECT aligned, 'domains' AS report, row_number() OVER (PARTITION BY aligned ORDER BY hour_start)::INT AS entry_no,
       json_object('time_start', strftime(hour_start, '%H:%M'),
                   'time_end', strftime(hour_start + INTERVAL 1 HOUR, '%H:%M'),
                   'statistics', list(json_object(domain, pages) ORDER BY domain))::VARCHAR AS entry_json
FROM hours
GROUP BY aligned, hour_start
UNION ALL
SELECT aligned, 'bots', 1,
       json_object('time_start', strftime(opens, '%H:%M'), 'time_end', strftime(closes, '%H:%M'),
                   'statistics', list({domain: domain, created_by_bots: pages} ORDER BY domain))::VARCHAR
FROM bots
GROUP BY aligned, opens, closes
UNION ALL
SELECT aligned, 'top_users',
       row_number() OVER (PARTITION BY aligned ORDER BY pages DESC, user_id, user_text NULLS FIRST)::INT AS entry_no,
       json_object('user_id', user_id, 'user_name', user_text, 'start_time', opens::TIMESTAMP::VARCHAR,
                   'end_time', closes::TIMESTAMP::VARCHAR, 'pages', titles, 'number_of_pages', pages)::VARCHAR
FROM users
QUALIFY entry_no <= 20
