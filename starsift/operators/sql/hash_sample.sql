SELECT review_id, product_id, product_title, star_rating, helpful_votes, helpfulness_ratio
FROM {bucketed_reviews}
WHERE bucket = 0
