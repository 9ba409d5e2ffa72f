WITH links AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS audience
    FROM {valid_reviews}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, product_id
)
SELECT a.product_id, (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS position,
       b.product_id AS other_product_id, count(*) AS shared_customers,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM links a
JOIN links b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.audience, b.audience
HAVING count(*) >= 2
QUALIFY position <= 5
