SELECT count(*) AS total_reviews, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS unique_products, min(review_date) AS earliest_review,
       max(review_date) AS latest_review, round(avg(star_rating * 100)) / 100 AS overall_average_rating
FROM {valid_reviews}
