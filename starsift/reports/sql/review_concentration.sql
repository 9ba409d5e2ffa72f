WITH members AS (
    SELECT entity, count(*) AS size, row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC) AS place,
           count(*) OVER (PARTITION BY entity) AS n
    FROM (SELECT product_id AS product, customer_id AS customer FROM {valid_reviews})
         UNPIVOT (member FOR entity IN (product, customer))
    GROUP BY entity, member
)
SELECT entity, n AS member_count, sum(size)::BIGINT AS review_count, count(*) FILTER (size = 1) AS single_review_members,
       sum(size) FILTER (place <= (n + 99) // 100) / sum(size) AS top_percent_share,
       sum((n + 1 - 2 * place) * size) / (n * sum(size)) AS gini
FROM members
GROUP BY entity, n
