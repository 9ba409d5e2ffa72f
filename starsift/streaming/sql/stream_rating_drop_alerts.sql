SELECT product_id, change_day, count(*) AS change_count, avg(star_rating) AS average_rating, stars / n AS baseline_rating
FROM {valid_upserts}
JOIN (SELECT product_id, count(*) AS n, sum(star_rating) AS stars FROM {valid_reviews} GROUP BY product_id) USING (product_id)
GROUP BY product_id, change_day, stars, n
HAVING count(*) >= 10 AND stars * count(*) - sum(star_rating) * n >= n * count(*)
