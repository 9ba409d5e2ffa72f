SELECT customer_id, review_id, product_id, product_title, star_rating, helpful_votes, total_votes,
       verified_purchase, review_date,
       concat_ws(',',
           CASE WHEN review_id IS NULL THEN 'missing_review_id' END,
           CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
           CASE WHEN star_rating IS NULL THEN 'missing_rating' WHEN rating IS NULL THEN 'unreadable_rating'
                WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END,
           CASE WHEN review_date IS NULL THEN 'missing_date' WHEN day IS NULL THEN 'unreadable_date' END
       ) AS reasons
FROM {parsed_reviews}
WHERE reasons <> ''
