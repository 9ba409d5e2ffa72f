SELECT customer_id, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
       avg(star_rating) AS average_rating, avg(helpfulness_ratio) AS average_helpfulness,
       count(*) FILTER (verified_purchase = 'Y') / count(*) AS verified_share,
       min(review_date) AS earliest_review, max(review_date) AS latest_review,
       nullif(max(gap), 0)::INT AS longest_gap_days
FROM (
    SELECT *, review_date - lag(review_date) OVER (PARTITION BY customer_id ORDER BY review_date) AS gap
    FROM {valid_reviews}
    WHERE customer_id IS NOT NULL
)
GROUP BY customer_id
