SELECT product_category, review_year,
       (row_number() OVER (PARTITION BY product_category, review_year ORDER BY count(*) DESC, product_id))::INT AS position,
       product_id, count(*) AS review_count, avg(star_rating) AS average_rating,
       count(*) / sum(count(*)) OVER (PARTITION BY product_category, review_year) AS review_share
FROM {valid_reviews}
GROUP BY product_category, review_year, product_id
QUALIFY position <= 20
