SELECT customer_id, review_id, product_id, product_title, rating AS star_rating, helpful AS helpful_votes,
       total AS total_votes, verified_purchase, day AS review_date
FROM {parsed_reviews}
