SELECT *
FROM {cast_lenient}
WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND review_date IS NOT NULL
