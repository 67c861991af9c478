-- Creations by domain and day, with all totals.
SELECT domain, created_date, count(*) AS number_of_pages, count(*) FILTER (user_is_bot) AS by_bots,
       count(*) FILTER (NOT user_is_bot) AS by_non_bots, count(*) FILTER (user_is_bot IS NULL) AS by_unknown
FROM (SELECT *, created_at::DATE AS created_date FROM created_pages)
GROUP BY CUBE (domain, created_date)
HAVING count(*) > 0
