SELECT customer_id, review_id, product_id, product_title, star_rating, helpful_votes, total_votes,
       verified_purchase, review_date, helpfulness_ratio, sentiment_label
FROM {valid_reviews}
