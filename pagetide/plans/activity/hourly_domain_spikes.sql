-- Hours with at least ten pages and four times the mean of the day before.
WITH hourly AS (
    SELECT domain, date_trunc('hour', created_at) AS hour_start, count(*) AS number_of_pages,
           count(*) FILTER (user_is_bot) AS created_by_bots
    FROM created_pages
    GROUP BY ALL
)
SELECT domain, hour_start, number_of_pages,
       coalesce(sum(number_of_pages) OVER (
           PARTITION BY domain ORDER BY hour_start
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ), 0)::BIGINT AS previous_day_pages,
       created_by_bots
FROM hourly
QUALIFY number_of_pages >= 10 AND 6 * number_of_pages >= previous_day_pages
    AND hour_start >= min(hour_start) OVER () + INTERVAL 24 HOUR
