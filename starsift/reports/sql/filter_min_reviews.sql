SELECT *
FROM {product_stats}
WHERE review_count >= 20
