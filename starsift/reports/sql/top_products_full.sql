SELECT (row_number() OVER (ORDER BY count(*) DESC, product_id, product_title NULLS FIRST))::INT AS position,
       product_id, product_title, count(*) AS review_count, round(avg(star_rating * 100)) / 100 AS average_rating,
       sum(helpful_votes)::BIGINT AS total_helpful_votes, round(avg(thousandths)) / 1000 AS average_helpfulness
FROM {valid_reviews}
GROUP BY product_id, product_title
HAVING count(*) >= 20
ORDER BY position
LIMIT 20
