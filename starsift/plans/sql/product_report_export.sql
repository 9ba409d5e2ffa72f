SELECT product_id, nullif(product_title, '') AS product_title, count(*) AS review_count,
       round(avg(star_rating * 100)) / 100 AS average_rating, sum(helpful_votes)::BIGINT AS total_helpful_votes,
       round(avg(thousandths)) / 1000 AS average_helpfulness
FROM {valid_reviews}
GROUP BY 1, 2
