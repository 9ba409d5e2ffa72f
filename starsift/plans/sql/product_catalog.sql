SELECT product_id,
       first(product_title ORDER BY title_count DESC, product_title) AS product_title,
       first(product_category ORDER BY category_count DESC, product_category) AS product_category,
       count(DISTINCT product_title) AS title_variants, count(*) AS review_count,
       min(review_date) AS earliest_review, max(review_date) AS latest_review
FROM (
    SELECT *, count(product_title) OVER (PARTITION BY product_id, product_title) AS title_count,
           count(product_category) OVER (PARTITION BY product_id, product_category) AS category_count
    FROM {valid_reviews}
)
GROUP BY product_id
