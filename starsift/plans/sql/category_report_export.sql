SELECT nullif(product_category, '') AS product_category, year_month, count(*) AS review_count,
       round(avg(star_rating * 100)) / 100 AS average_rating
FROM {valid_reviews}
GROUP BY 1, 2
