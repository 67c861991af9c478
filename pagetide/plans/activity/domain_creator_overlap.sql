-- The creators that two domains have in common.
WITH creators AS (
    SELECT domain, user_id, count(*) OVER (PARTITION BY domain) AS size
    FROM domain_pages
    WHERE user_id IS NOT NULL
    GROUP BY domain, user_id
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_creators,
       a.size AS creators_a, b.size AS creators_b, count(*) / (a.size + b.size - count(*)) AS overlap_share
FROM creators AS a
JOIN creators AS b ON a.user_id = b.user_id AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size
