-- Every user's current pages from the example range, a thousand to a row.
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS number_of_pages,
           (row_number() OVER (PARTITION BY user_id ORDER BY created_at, page_id, domain) + 999) // 1000 AS part_no
    FROM domain_pages
    WHERE created_at BETWEEN TIMESTAMPTZ '2025-03-05 00:00:00+00' AND TIMESTAMPTZ '2025-03-08 00:00:00+00'
)
SELECT user_id, part_no,
       list({page_id: page_id, page_title: page_title} ORDER BY created_at, page_id, domain) AS pages,
       number_of_pages
FROM numbered
GROUP BY user_id, part_no, number_of_pages
