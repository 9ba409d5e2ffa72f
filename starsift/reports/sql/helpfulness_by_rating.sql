SELECT star_rating, count(*) AS review_count, round(avg(thousandths)) / 1000 AS average_helpfulness
FROM {valid_reviews}
WHERE total_votes >= 10
GROUP BY star_rating
ORDER BY star_rating
