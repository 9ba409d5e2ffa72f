SELECT DISTINCT product_id, review_date, count(*) OVER that_day AS review_count, count(*) OVER before AS prior_count,
       avg(star_rating) OVER that_day AS average_rating, avg(star_rating) OVER before AS prior_rating,
       avg((verified_purchase IS NOT DISTINCT FROM 'Y')::INT) OVER that_day AS verified_share
FROM {valid_reviews}
WINDOW that_day AS (PARTITION BY product_id, review_date),
       before AS (PARTITION BY product_id ORDER BY review_date
                  RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY review_count >= 10 AND 6 * review_count >= prior_count
