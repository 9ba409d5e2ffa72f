SELECT product_id, product_title, count(*) AS sample_review_count, round(avg(star_rating * 100)) / 100 AS average_rating,
       sum(helpful_votes)::BIGINT AS total_helpful_votes, round(avg(thousandths)) / 1000 AS average_helpfulness
FROM {bucketed_reviews}
WHERE bucket = 0
GROUP BY product_id, product_title
HAVING count(*) >= 20
ORDER BY sample_review_count DESC, product_id, product_title NULLS FIRST
LIMIT 20
