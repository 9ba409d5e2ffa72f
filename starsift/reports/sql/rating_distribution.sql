-- The percentage is rounded as the decimal text of the double.
SELECT star_rating, count(*) AS count,
       round((count(*) / sum(count(*)) OVER () * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS percentage
FROM {valid_reviews}
GROUP BY star_rating
ORDER BY star_rating
