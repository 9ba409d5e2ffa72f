SELECT year_month, count(*) AS review_count, round(avg(star_rating * 100)) / 100 AS average_rating,
       count(*) FILTER (star_rating > 3) AS positive_count, count(*) FILTER (star_rating = 3) AS neutral_count,
       count(*) FILTER (star_rating < 3) AS negative_count
FROM {valid_reviews}
GROUP BY year_month
