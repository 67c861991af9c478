-- Each domain's top twenty, with their latest names.
WITH counts AS (
    SELECT domain, user_id, count(*) AS number_of_pages,
           count(*) / sum(count(*)) OVER (PARTITION BY domain) AS domain_share
    FROM domain_pages
    GROUP BY domain, user_id
), latest_names AS (
    SELECT user_id, first(user_text ORDER BY created_at DESC, user_text) AS user_name
    FROM for_user
    WHERE user_text IS NOT NULL
    GROUP BY user_id
)
SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY number_of_pages DESC, user_id)::INT AS user_rank,
       user_id, user_name, number_of_pages, domain_share
FROM counts
LEFT JOIN latest_names USING (user_id)
WHERE user_id IS NOT NULL
QUALIFY user_rank <= 20
