WITH authored AS (
    SELECT *, min(review_year) OVER (PARTITION BY customer_id) AS cohort_year
    FROM {valid_reviews}
    WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_year, count(DISTINCT customer_id) AS size FROM authored GROUP BY cohort_year
)
SELECT cohort_year, review_year, count(DISTINCT customer_id) AS active_customers,
       active_customers / size AS retention, count(*) AS review_count, avg(star_rating) AS average_rating
FROM authored
JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, review_year, size
