SELECT DISTINCT product_id, review_date, count(*) OVER (PARTITION BY product_id, review_date) AS day_count,
       count(*) OVER so_far AS cumulative_count, avg(star_rating) OVER so_far AS cumulative_rating,
       count(*) OVER recent AS recent_count, avg(star_rating) OVER recent AS recent_rating
FROM {valid_reviews}
WINDOW so_far AS (PARTITION BY product_id ORDER BY review_date),
       recent AS (PARTITION BY product_id ORDER BY review_date RANGE INTERVAL 89 DAYS PRECEDING)
