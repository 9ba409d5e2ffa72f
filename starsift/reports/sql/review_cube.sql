SELECT grouping(product_category, review_year, verified_purchase)::INT AS rolled_up,
       product_category, review_year, verified_purchase, count(*) AS review_count,
       count(DISTINCT customer_id) AS unique_customers, avg(star_rating) AS average_rating,
       avg(helpfulness_ratio) AS average_helpfulness, avg((star_rating >= 4)::INT) AS positive_share
FROM {valid_reviews}
GROUP BY CUBE (product_category, review_year, verified_purchase)
HAVING count(*) > 0
